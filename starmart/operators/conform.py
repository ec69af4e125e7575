"""Bronze to silver: clean each entity by its spec, then keep the latest row per key.

One generic operator covers every entity: a single ``select`` built from the
spec (casts plus the cleaning rule of each column) followed by the latest-row
deduplication. Cleaning happens before deduplication, so rows that differ only
in padding or case of a cleaned column count as the same row, and codes such as
``' nl '`` and ``'NL'`` fall into one key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import application_key
from starmart.functions.text import clean_text, text_to_double, title_words, upper_code
from starmart.operators.dedup import latest_rows
from starmart.specs import ENTITIES, OTHER_ENTITIES, EntitySpec


def _rule_column(name: str, rule: str | None, raw_type: str, lenient: bool) -> Column:
    c = F.col(name)
    if rule == "T":
        return clean_text(c).alias(name)
    if rule == "Ti":
        return title_words(c).alias(name)
    if rule == "U":
        return upper_code(c).alias(name)
    if rule == "W":
        return text_to_double(c, lenient=lenient, label=name).alias(name)
    if rule == "N":
        whole = clean_text(c)
        return (whole.try_cast(raw_type) if lenient else whole.cast(raw_type)).alias(name)
    return c.cast(raw_type).alias(name)


_PROJECTIONS: dict[tuple, list[Column]] = {}


def clean_entity(spec: EntitySpec, df: DataFrame, lenient: bool = False) -> DataFrame:
    """Apply the spec's column rules, in one projection, keeping spec column order.

    The projection's Column objects are built once per application and spec.
    """
    cache_key = (application_key(), spec.name, lenient)
    if cache_key not in _PROJECTIONS:
        _PROJECTIONS[cache_key] = [_rule_column(c, spec.rules.get(c), t, lenient) for c, t in spec.columns]
    return df.select(*_PROJECTIONS[cache_key])


def conform_entity(
    spec: EntitySpec, df: DataFrame, lenient: bool = False, needed: Sequence[str] | None = None
) -> DataFrame:
    """Clean, then keep one row per key under the latest-row rule, with all or the ``needed`` columns."""
    cleaned = clean_entity(spec, df, lenient)
    cluster = spec.key[:1] if len(spec.key) > 1 else None
    return latest_rows(cleaned, spec.key, spec.column_names, cluster_by=cluster, needed=needed)


def conform(name: str, df: DataFrame, lenient: bool = False, needed: Sequence[str] | None = None) -> DataFrame:
    """Conform a raw or bronze DataFrame of the named entity."""
    spec = ENTITIES.get(name) or OTHER_ENTITIES[name]
    return conform_entity(spec, df, lenient, needed)


def type_bronze(spec: EntitySpec, bronze: DataFrame, lenient: bool = False) -> DataFrame:
    """Cast the text columns of a bronze table back to the entity's declared types.

    Numbers and timestamps are read after rule T (trim, null tokens to null),
    so a padded ``' 12 '`` or a literal ``NULL`` in a numeric column is handled;
    timestamps use the extract format ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``. A value
    that still does not parse fails the job, or becomes null when ``lenient``.
    Text columns stay exactly as extracted; conforming cleans them later.
    """
    cols = []
    for c, t in spec.columns:
        if t == "string":
            cols.append(F.col(c))
            continue
        value = clean_text(c)
        if t.startswith("timestamp"):
            parsed = F.try_to_timestamp(value) if lenient else F.to_timestamp_ntz(value)
            cols.append(parsed.cast(t).alias(c))
        else:
            cols.append((value.try_cast(t) if lenient else value.cast(t)).alias(c))
    return bronze.select(*cols)
