"""Find leaked credentials and sort out false positives with a random forest.

Long runs of letters and digits are candidates, and so is every value assigned
to a password, secret, key or token, however short.  Most are identifiers,
hashes or numbers, so a forest trained on labelled findings judges each by its
length, its changes between kinds of characters, how much of it dictionary
words cover, the path of the file and the neighbouring words.  Everything runs
in Spark's own expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables

# At least 16 characters of keys, tokens and encoded bytes, one of them a digit.
RUN = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
# A name that holds a credential, and the sign that assigns a value to it.
NAME = r"(?i:passw|passphrase|pwd|secret|key|token)[A-Za-z0-9_-]*+[\\\"'`\]]*+"
SIGN = r"[=:]{1,2}+>?+"
# Marks a word whose value the words before it assign, and the two ends of a candidate.
ASSIGNED, EDGE = "\x02", "\x01"
# Groups: the text up to the value, then the value in double or single quotes or bare, or a run.
CANDIDATE = (
    rf"((?:{ASSIGNED}(?:{SIGN})?+|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]*{NAME}{SIGN})\\?+)"
    r"""(?:"([^"\x00-\x20]+)|'([^'\x00-\x20]+)|([^\x00-\x20"'`,;&=:\\][^\x00-\x20"'`,;&]*))"""
    rf"|({RUN})"
)
CHANGES = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
SOUNDS = r"(?<=[aeiou])(?=[b-df-hj-np-tv-z])|(?<=[b-df-hj-np-tv-z])(?=[aeiou])"
# Words that mark identifiers, file names and placeholders rather than random keys.
DICTIONARY = (
    "test|example|sample|dummy|change|your|here|file|name|data|user|page|index|image|version|build|release|"
    "config|default|model|train|table|order|item|with|this|that|from|http|mail|home|main|time|date|list|type|value"
)
_NUMBERS = ["length", "digits", "capitals", "changes", "sounds", "dictionary"]
_WORDS = ["path", "before", "prefix", "after"]


def findings(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text, path): doc_id, place (word number), candidate and features.

    A word with several candidates gives a row for each.  A value ends with its
    word.  A NULL text has no candidates; a NULL path counts as empty.
    """
    texts = docs.where(F.col("text").rlike(rf"{RUN}|{NAME}{tables.SPACE[:-1]}*+[=:]")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"),
        F.split(F.translate("text", ASSIGNED + EDGE, "\x03\x03"), tables.SPACE).alias("words"),
    )
    near = lambda i, k: F.coalesce(F.get("words", i + k), F.lit(""))
    earlier = lambda i: F.concat_ws(" ", F.when(i > 1, near(i, -2)), F.when(i > 0, near(i, -1)))
    # The sign stands at the end of the words before, or at the start of this one.
    assigned = lambda w, i: (near(i, -1).rlike("[=:]>?$") | w.rlike("^[=:]")) & F.concat(earlier(i), F.lit(ASSIGNED), w).rlike(
        rf"{NAME} ?(?:{SIGN}{ASSIGNED}|{ASSIGNED}{SIGN})"
    )
    marked = F.transform("words", lambda w, i: F.when(assigned(w, i), F.concat(F.lit(ASSIGNED), w)).otherwise(w))
    places = F.filter(
        F.transform(marked, lambda w, i: F.when(w.rlike(CANDIDATE), F.struct(i.alias("place"), w.alias("word")))),
        lambda f: f.isNotNull(),
    )
    found = F.transform(
        places,
        lambda f: F.struct(
            f["place"].alias("place"),
            earlier(f["place"]).alias("earlier"),
            near(f["place"], 1).alias("later"),
            # Text and candidates take turns.
            F.split(F.regexp_replace(f["word"], CANDIDATE, f"$1{EDGE}$2$3$4$5{EDGE}"), EDGE).alias("parts"),
        ),
    )
    rows = texts.select("doc_id", "path", F.explode(found).alias("f")).select("doc_id", "path", "f.*")
    rows = rows.select("*", F.posexplode("parts").alias("at", "part")).where("at % 2 = 1")
    part = lambda k: F.get("parts", F.col("at") + k)
    # Names and words further away than this say nothing about the candidate.
    lead = F.right(F.concat(F.when(F.col("at") == 1, F.concat("earlier", F.lit(" "))).otherwise(""), part(-1)), F.lit(200))
    rest = F.left(part(1), F.lit(200))
    rows = rows.select(
        "doc_id",
        "place",
        "path",
        # What closes the expression around a value is not part of it.
        F.regexp_replace("part", r"(?<=.)[\\)\]}>]+$", "").alias("candidate"),
        lead.alias("lead"),
        F.when(rest.rlike("[A-Za-z_]"), rest).otherwise(F.col("later")).alias("after"),
    )
    size, c = F.length("candidate"), F.col("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    return rows.select(
        "doc_id",
        "place",
        "candidate",
        "path",
        F.lower(F.regexp_extract("lead", r"([A-Za-z_]*)[^A-Za-z_]*$", 1)).alias("before"),
        F.lower(F.regexp_extract("lead", r"([A-Za-z_]+)[^A-Za-z_=:]*[=:][^A-Za-z_]*$", 1)).alias("prefix"),
        F.lower(F.regexp_extract("after", r"[A-Za-z_]+", 0)).alias("after"),
        size.cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share(CHANGES).alias("changes"),
        share(SOUNDS).alias("sounds"),
        (1 - F.length(F.regexp_replace(F.lower(c), DICTIONARY, "")) / size).alias("dictionary"),
    )


def fit(labelled: DataFrame, sample: int = 50_000, trees: int = 30) -> PipelineModel | float:
    """Train on ``labelled`` findings (with a column is_secret, 0 or 1), at most about ``sample`` of them.

    Labels that are all alike leave nothing to learn: the result is then their
    common value as the score of every finding, and 1 without any label, so
    that nothing is taken for a false positive unseen.
    """
    labelled = labelled.where("is_secret is not null").withColumn("label", F.col("is_secret").cast("double"))
    total, lowest, highest = labelled.agg(F.count("label"), F.min("label"), F.max("label")).first()
    if lowest == highest:
        return 1.0 if lowest is None else lowest
    share = min(1.0, sample / total)
    chosen = F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_003)) < share * 1_000_003
    hashed = FeatureHasher(inputCols=_WORDS, outputCol="context", numFeatures=256)
    vector = VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=11, featureSubsetStrategy="0.3")
    return Pipeline(stages=[hashed, vector, forest]).fit(labelled.where(chosen))


def scan(docs: DataFrame, model: PipelineModel | float, threshold: float = 0.5) -> DataFrame:
    """All findings in ``docs`` with the forest's score and whether they count as secrets.

    Returns doc_id, place, length, secret_sha256 (never the secret itself), score and is_secret.
    """
    if isinstance(model, float):
        judged = findings(docs).withColumn("score", F.lit(model))
    else:
        judged = model.transform(findings(docs)).withColumn("score", vector_to_array("probability")[1])
    return judged.select(
        "doc_id",
        "place",
        F.col("length").cast("int").alias("length"),
        F.sha2("candidate", 256).alias("secret_sha256"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )
