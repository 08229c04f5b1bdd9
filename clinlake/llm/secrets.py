"""Secret scans: words that may be credentials, and a random forest that removes false positives.

All of it runs inside Spark's own functions and its machine-learning library. Findings name a
secret by its digest and a masked form, so that the report doesn't spread what it found.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.text import WHITESPACE
from clinlake.session import ensure_checkpoint_dir

LEAST_LENGTH = 12
#: Labelled findings that a forest is grown from at most about; they are drawn evenly from all.
MAX_TRAINING_FINDINGS = 50_000
SEED = 3
#: Words that make up file names, addresses and placeholders rather than random strings.
DICTIONARY = (
    "admin", "api", "archive", "blog", "com", "config", "content", "data", "default", "doc", "download", "example",
    "file", "home", "html", "http", "image", "index", "info", "local", "log", "mail", "main", "name", "net", "news",
    "org", "page", "path", "post", "public", "sample", "site", "src", "static", "temp", "test", "user", "version", "www",
)
#: Names that stand before credentials.
SECRET_NAMES = ("access", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "pwd", "secret",
                "token")
_NAME = rf"(?i)(?:{'|'.join(SECRET_NAMES)})[\w.\-]*[\"']?"
FEATURES = ("length", "digits", "capitals", "transitions", "distinct_characters", "hexadecimal", "dictionary_coverage",
            "path_marks", "named", "named_nearby")


def find_candidates(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (doc_id, text) that may hold a secret: doc_id, at, word, before and after.

    These are words of ``LEAST_LENGTH`` characters or more with a digit, or all in capitals, and words
    of any kind behind one of ``SECRET_NAMES`` with ``=`` or ``:``, in the same word or up to two words
    on. ``at`` is the word's place in the text, from 0; ``before`` holds the two words in front of it.
    """
    words = docs.select("doc_id", F.split("text", WHITESPACE).alias("words"))
    maybe = lambda w: (F.length(w) >= LEAST_LENGTH) & F.regexp_like(w, F.lit(r"[0-9]|^[^a-z]*[A-Z]{16}[^a-z]*$"))
    places = F.array_compact(F.transform("words", lambda w, i: F.when(maybe(w), i)))
    names = F.array_compact(F.transform("words", lambda w, i: F.when(F.contains(w, F.lit("=")) | F.contains(w, F.lit(":")), F.when(
        F.regexp_like(w, F.lit(f"{_NAME}[=:]"))
        | (F.regexp_like(w, F.lit("^[=:]")) & F.regexp_like(F.get("words", i - 1), F.lit(f"{_NAME}$"))), i))))
    ends = lambda i: F.regexp_like(F.get("words", i), F.lit(r"[=:][\"'(\[]*$")).cast("int")
    behind = F.filter(F.flatten(F.transform(names, lambda i: F.sequence(i + ends(i), i + 2 * ends(i)))),
                      lambda i: F.coalesce(_value(F.get("words", i)), F.lit("")) != "")
    places = F.array_distinct(F.concat(places, behind))
    near = lambda k: F.coalesce(F.get("words", F.col("at") + k), F.lit(""))
    return words.select("doc_id", "words", F.explode(places).alias("at")).select(
        "doc_id", "at", near(0).alias("word"), F.concat_ws(" ", near(-2), near(-1)).alias("before"), near(1).alias("after"))


def _value(word: Column) -> Column:
    """What stands behind a name and its ``=`` or ``:``, without quotes and closing marks."""
    return F.regexp_replace(F.regexp_replace(word, r"^[\"'(\[]*(?:(?:[A-Za-z_.\-]+[\"']?)?[=:])?[\"']*", ""), r"[\"')\],;.!?]+$", "")


def describe_candidates(candidates: DataFrame) -> DataFrame:
    """Adds ``value`` and the ``FEATURES`` of each candidate."""
    value, size = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    names = "(?i)" + "|".join(SECRET_NAMES)
    unknown = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    features = {
        "length": F.length(value),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "transitions": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hexadecimal": F.regexp_like(value, F.lit("^[0-9a-f]+$")),
        "dictionary_coverage": 1 - F.length(unknown) / size,
        "path_marks": share(r"[/\\.@:?&]"),
        "named": F.regexp_like("word", F.lit(f"{names}")),
        "named_nearby": F.regexp_like(F.concat_ws(" ", "before", "after"), F.lit(names)),
    }
    return candidates.withColumn("value", _value(F.col("word"))).select(
        "*", *(features[name].cast("double").alias(name) for name in FEATURES))


def fit_secret_filter(labelled: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS) -> PipelineModel | None:
    """Grows a random forest from ``labelled`` findings: word, before, after and is_secret.

    About ``max_findings`` of them are used at most. Rows without a word or label are left out. Without
    any other rows there is no forest (None).
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.where(F.col("word").isNotNull() & F.col("is_secret").isNotNull()).select(
        "word", "before", "after", "is_secret").checkpoint()  # so that the texts behind it are searched once
    number = usable.count()
    if not number:
        return None
    share = max_findings / number
    drawn = usable if share >= 1 else usable.where(F.rand(SEED) < share)
    described = describe_candidates(drawn).withColumn("label", F.col("is_secret").cast("double"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=6, seed=SEED, labelCol="label"),
    ]).fit(described)


def scan_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text) with the forest's verdict.

    Returns doc_id, at, masked (a third of the value, four characters at most, and its length), sha256, probability and is_secret.
    Without a forest every candidate counts as a secret, since nothing tells which are harmless; one that
    learned from harmless findings alone finds none. Null and empty texts have no candidates. Repeated rows are reported each; other columns aren't read.
    """
    described = describe_candidates(find_candidates(docs))
    judged = model.transform(described) if model else described
    probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)) if model else F.lit(1.0)
    return judged.select(
        "doc_id", "at", F.concat(F.expr("left(value, least(4, length(value) div 3))"), F.lit("*"), F.length("value").cast("string")).alias("masked"),
        F.sha2("value", 256).alias("sha256"), probability.alias("probability"),
        (probability >= threshold).alias("is_secret"))
