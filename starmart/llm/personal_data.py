"""Personal data in texts: strict formats, and look-alikes that boosted trees accept.

Strict formats are always reported. Besides, loose patterns propose every span that might
be an e-mail address, IP address, card or phone number; proposals may overlap.
Gradient-boosted trees score a proposal by its format and by the words around it.
They learn from labelled texts with loose formats that are personal data and others that
only look like it. Per kind, texts whose values and wording were held out set the score that
keeps precision high.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import let, text_or_empty
from starmart.llm.labelled_spans import labelled_texts
from starmart.llm.spans import none, overlaps, spans, written

KINDS = ("email", "ip", "card", "phone")

#: Strict formats. Guards in front keep a failed start from being tried again at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

#: Loose patterns behind the proposals.
PROPOSALS = {
    "email": r"(?<![^\x20\x09-\x0D<>()\[\],;:\"])[^\x20\x09-\x0D@<>()\[\],;:\"]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)(?=[^\x20\x09-\x0D@<>()\[\],;:\"]{3})[^\x20\x09-\x0D@<>()\[\],;:\".!?]++(?:[.!?]++[^\x20\x09-\x0D@<>()\[\],;:\".!?]++)*+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\.|\[\.\]|,)[0-9]{1,3}+){3}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{1,7}+(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:(?:\+|00)?[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
_CUES = {"email": "(?i)mail|contact|write", "ip": "(?i)ip|host|server|address", "card": "(?i)card|visa|pay|credit", "phone": "(?i)tel|phone|call|fax|mobile"}

#: Words in front of numbers that are no personal data.
_OTHER = r"(?i)\b(?:order|invoice|part|serial|item|isbn|batch|version|article|ticket)\b"
_TOO_LARGE = r"25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}"
#: Amounts and years, which phone numbers seldom hold.
_FIGURES = r"\b000\b|\b(?:19|20)[0-9]{2}$"

#: The precision a threshold must keep.
PRECISION = 0.99
TREES, DEPTH = 5, 3


def luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    digits = F.split(F.reverse(number), "")

    def add(total: Column, x: Column) -> Column:
        return total + x

    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), add) % 10 == 0


def _card(match: Column) -> Column:
    digits = F.regexp_replace(match, r"[\x20-]", "")
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)


def strict(text: Column) -> dict[str, Column]:
    digits = lambda match: F.length(F.regexp_replace(match, "[^0-9]", ""))
    return {
        "email": spans(text, EMAIL, lambda match: match.isNotNull(), text.contains("@")),
        "ip": spans(text, IP, lambda match: match.rlike(_IP_PARTS)),
        "card": spans(text, CARD, _card),
        "phone": spans(text, PHONE, lambda match: digits(match).between(9, 15), text.contains("+")),
    }


def _features(kind: str, text: Column, span: Column) -> list[Column]:
    """Format and context of a proposal."""
    value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    after = F.substring(text, span["end"] + 1, F.lit(8))
    counts = [F.regexp_count(value, F.lit(p)) for p in ("[0-9]", "[A-Za-z]", r"[\x20()-]", r"\.", r"[\[\]]", r"[^\x00-\x7F]")]
    flags = [value.startswith("+"), value.rlike(r"\.[A-Za-z]{2,}$"), before.rlike(_CUES[kind]), before.rlike(r"[\w#$=/.-]$"), after.rlike(r"^[\w%=/-]"), before.rlike(_OTHER)]
    if kind == "card":
        flags.append(luhn(F.regexp_replace(value, "[^0-9]", "")))
    if kind == "ip":
        flags.append(value.rlike(_TOO_LARGE))
    if kind == "phone":
        flags.append(value.rlike(_FIGURES))
    return [c.cast("double") for c in (F.length(value), *counts, *flags)]


def train(spark: SparkSession) -> dict[str, tuple[GBTClassificationModel, float]]:
    """Trees and threshold of each kind."""
    texts = spark.createDataFrame(list(labelled_texts()), "kind string, text string, real boolean, held_out boolean").coalesce(1)
    models = {}
    for kind, pattern in PROPOSALS.items():
        proposed = texts.where(F.col("kind") == kind).withColumn("span", F.explode(spans(F.col("text"), pattern, lambda match: match.isNotNull())))
        examples = proposed.select(
            F.array(*_features(kind, F.col("text"), F.col("span"))).alias("features"),
            F.col("real").cast("double").alias("label"),
            "held_out",
        )
        width = len(_features(kind, F.lit(""), F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))))
        columns = [F.col("features")[i].alias(f"f{i}") for i in range(width)]
        own = VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="vector").transform(examples.select("label", "held_out", *columns)).cache()
        model = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(own.where("not held_out"))
        scored = own.where("held_out").select("label", boosted(model, [F.col(f"f{i}") for i in range(width)]).alias("score"))
        levels = scored.groupBy("score").agg(F.sum("label").alias("yes"), F.count("*").alias("all")).orderBy(F.col("score").desc()).collect()
        yes = total = 0
        threshold = None
        for level in levels:
            yes, total = yes + level["yes"], total + level["all"]
            if yes >= PRECISION * total:
                threshold = level["score"]
        own.unpersist()
        if threshold is not None:
            models[kind] = (model, threshold)
    return models


def boosted(model: GBTClassificationModel, features: list[Column]) -> Column:
    """The model's score as one expression."""

    def value(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= float(split.threshold()), value(node.leftChild())).otherwise(value(node.rightChild()))

    return sum((value(tree._call_java("rootNode")) * float(weight) for tree, weight in zip(model.trees, model.treeWeights)), F.lit(0.0))


def found(documents: DataFrame) -> DataFrame:
    """Adds the strict spans per kind, and ``likely_<kind>`` with those that the trees add.

    Spans are start and end (exclusive) in code points; added spans never overlap strict
    ones of any kind. Null and empty texts have none.
    """
    text = text_or_empty()
    out = documents.withColumns(strict(text))
    likely = {f"likely_{kind}": none() for kind in KINDS}
    for kind, (model, threshold) in train(documents.sparkSession).items():
        likely[f"likely_{kind}"] = _accepted(kind, text, model, threshold)
    return out.withColumns(likely)


def _accepted(kind: str, text: Column, model: GBTClassificationModel, threshold: float) -> Column:
    """Proposals apart from all strict spans that score at least the threshold."""
    proposed = spans(text, PROPOSALS[kind], lambda match: match.isNotNull())
    apart = let(F.concat(*KINDS), lambda others: F.filter(proposed, lambda s: ~overlaps(s, others)))
    return F.filter(apart, lambda s: boosted(model, _features(kind, text, s)) >= threshold)


def written_spans(likely: bool) -> Column:
    """Spans as ``kind:start:end``, by kind and then by start; with or without the added ones."""
    return F.array_join(F.concat(*(written(k, F.array_sort(F.concat(k, f"likely_{k}")) if likely else F.col(k)) for k in KINDS)), ",")
