"""Secrets in documents, with a random forest that removes false findings.

A finding is a private key from its first to its last line, any quoted or unspaced value that is
assigned to a name like "password", however short, the password in an address such as
``scheme://user:password@host``, or a long run of key characters.  Most long runs are harmless: checksums, file names,
versions.  The forest tells them apart by length, how often the kind of
character changes, coverage by dictionary words, being part of a path, and the words before.
It is trained from labelled findings.  Finding, features and scoring are Spark expressions.

Null and empty texts have no findings.  Each occurrence is a finding of its own, in repeated rows
too.  Without labels of both kinds there is no forest, and every finding counts as a secret with a
score of 1.  Extra columns are ignored.  The result shows the first four characters only and a digest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import text_of

KEY = "A-Za-z0-9+/_-"
#: Characters looked at before and after a finding.
AROUND = 48
#: Words that harmless names are made of.
DICTIONARY = (
    "test example sample dummy user name image photo file page main index build release version module package source "
    "config default static assets public local data report document backup archive download upload http www html json"
).split()
SECRET_WORDS = "password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|auth|credential|bearer|private"
#: Looks ahead to a secret word in the name that begins here.  The word may end in "s" and go on as in
#: ``token_production`` or ``passwordOld``, not as in ``author``.
NAMES_SECRET = rf"(?=[\w-]*?(?i:{SECRET_WORDS})[sS]?(?![a-z]|(?<=[A-Z])[A-Z]))"
NAME = r"(?:(?i:api|access|private) )?+[\w-]++[\"']?"
SIGN = r"(?::=|=>|[=:](?!=)|(?<=\s)={2,3})"
#: The name of a secret, such as ``DB_PASSWORD``, with an assignment behind it.  Most words fail the first test.
ASSIGNMENT = rf"(?<![\w-])(?={NAME}\s*+[=:]){NAMES_SECRET}({NAME})\s*+({SIGN})\s*+([\"']?)"
PRIVATE_KEY = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
#: A whole private key, a value in quotes, or one up to white space without closing punctuation.
VALUE = rf"{PRIVATE_KEY}|(?<=\")[^\"\r\n]+(?=\")|(?<=')[^'\r\n]+(?=')|[^\s\"']\S*(?<![,;.)\]}}\"'])"
ADDRESS = r"(?<![\w+.-])([A-Za-z][\w+.-]*+://[^\s/:@]*+:)([^\s/]+)(?=@)"
#: A long run of key characters that isn't itself the name of an assigned secret.
RUN = rf"(?<![{KEY}])(?![{KEY}]*?(?<![\w-]){NAMES_SECRET}[\w-]++[\"']?\s*+{SIGN})[{KEY}]{{16,}}+={{0,2}}"
#: Groups 1, 2, 3 and 5 stand before a value, which is group 4, 6 or 7.  Groups of other alternatives are empty.
FINDING = rf"{ASSIGNMENT}({VALUE})|{ADDRESS}|({PRIVATE_KEY}|{RUN})"
#: Put around each value; Unicode keeps these two characters free for such use.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
MARKED = f"$1$2$3$5{OPEN}$4$6$7{CLOSE}"
HARMLESS_WORDS = "commit|checksum|sha|md5|hash|digest|revision|uuid|guid|etag|version|build|image|file|page|see"
FEATURES = ["length", "digits", "upper", "changes", "distinct", "dictionary", "slashes", "in_path", "assigned", "quoted", "secret_word", "harmless_word"]


def findings(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """A row per finding: ``keep``, its number in the text, the ``value``, and what stands ``before`` and ``after``.

    ``before`` has no white space around an assignment sign.
    """
    marked = F.regexp_replace(F.translate(text_of(text), OPEN + CLOSE, "\ufffd\ufffd"), F.lit(FINDING), F.lit(MARKED))
    # Texts and values take turns: the first value has index 1.
    parts = docs.select(*keep, F.split(marked, f"[{OPEN}{CLOSE}]", -1).alias("_parts")).where(F.size("_parts") > 1)
    part = lambda i: F.coalesce(F.get("_parts", i), F.lit(""))
    each = F.transform(F.sequence(F.lit(1), F.expr("size(_parts) div 2").cast("int")), lambda k: F.struct(
        k.alias("finding"), part(2 * k - 1).alias("value"),
        F.right(F.concat(part(2 * k - 3), part(2 * k - 2)), F.lit(AROUND)).alias("before"), F.left(F.concat(part(2 * k), part(2 * k + 1)), F.lit(AROUND)).alias("after"),
    ))
    return parts.select(*keep, F.explode(each).alias("_each")).select(*keep, "_each.*")


def names_secret() -> Column:
    """Whether the surroundings or the format say that the value is a secret."""
    before = F.col("before")
    return (
        F.lower(before).rlike(rf"({SECRET_WORDS})\W*$") | before.rlike(rf"{ASSIGNMENT}$")
        | (before.rlike(r"://[^\s/:@]*:$") & F.col("after").startswith("@")) | F.col("value").rlike(PRIVATE_KEY)
    )


def with_features(found: DataFrame) -> DataFrame:
    value, before = F.col("value"), F.lower("before")
    n = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    flag = lambda condition: condition.cast("double")
    return found.withColumns({
        "length": n.cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "changes": share("(?<=[a-z])(?![a-z]).|(?<=[A-Z])(?![A-Z]).|(?<=[0-9])(?![0-9])."),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / n,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / n,
        "slashes": share("/"), "in_path": flag(before.rlike(r"[./\\:]$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b")),
        "assigned": flag(before.rlike(r"[=:]\s*[\"']?$")), "quoted": flag(before.rlike("[\"']$")),
        "secret_word": flag(names_secret()), "harmless_word": flag(before.rlike(rf"\b({HARMLESS_WORDS})\W*$")),
    })


def fit(labelled: DataFrame, trees: int = 20, depth: int = 5) -> PipelineModel | None:
    """Train from findings with columns ``value, before, after`` and ``label`` (1: a secret); None without both labels."""
    if labelled.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=11, rawPredictionCol="_raw", probabilityCol="_chance", predictionCol="_guess")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_vector"), forest]).fit(with_features(labelled))


def scan(docs: DataFrame, model: PipelineModel | None, id_column: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per finding: ``doc_id, finding, shown, value_sha256, score, secret``."""
    found = findings(docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")), ["doc_id"])
    scored = found if model is None else model.transform(with_features(found))
    score = F.lit(1.0) if model is None else vector_to_array("_chance")[1]
    return scored.select(
        "doc_id", "finding", F.left("value", F.lit(4)).alias("shown"), F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"),
        score.alias("score"), (score >= threshold).alias("secret"),
    )
