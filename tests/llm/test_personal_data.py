"""Personal data in formats that only the trees accept."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.llm import personal_data
from starmart.llm.labelled_spans import labelled_texts


def test_personal_data_in_loose_formats(spark: SparkSession) -> None:
    """Made-up addresses and numbers; the second of each pair is what should be found."""
    cases = [
        ("Please call (555) 123-4567 today.", "phone", "(555) 123-4567"),
        ("Reach us at: 646-555-0102.", "phone", "646-555-0102"),
        ("Questions? name [at] host.org.", "email", "name [at] host.org"),
        ("It came from 203[.]0[.]113[.]9 again", "ip", "203[.]0[.]113[.]9"),
        ("charged to 4222.2222.2222.2220 twice", "card", "4222.2222.2222.2220"),
        ("They arrive [at] night, order 646-555-0102, rows 4,5,6,7 and 4222.2222.2222.2221", None, None),
        ("Sales were 510 000 1700 and 212 405 2011 in all.", None, None),
    ]
    rows = personal_data.found(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")).collect()
    got = {(r["doc_id"], k, r["text"][s["start"] : s["end"]]) for r in rows for k in personal_data.KINDS for s in (*r[k], *r[f"likely_{k}"])}
    assert got == {(i, kind, value) for i, (_, kind, value) in enumerate(cases) if kind}


def test_held_out_texts_share_no_value_or_wording(spark: SparkSession) -> None:
    """All texts of the model's own set; on those it did not learn from, accepted proposals are right and most are accepted."""
    texts = list(labelled_texts())
    learned = {text for _, text, _, held in texts if not held}
    assert not learned & {text for _, text, _, held in texts if held}
    held = [(i, text) for i, (_, text, _, out) in enumerate(texts) if out]
    right = wrong = missed = 0
    for row in personal_data.found(spark.createDataFrame(held, "doc_id long, text string")).collect():
        kind, _, real, _ = texts[row["doc_id"]]
        accepted = bool(row[kind] or row[f"likely_{kind}"])
        right, wrong, missed = right + (accepted and real), wrong + (accepted and not real), missed + (real and not accepted)
    assert right >= 0.99 * (right + wrong) and right >= 0.8 * (right + missed), (right, wrong, missed)
