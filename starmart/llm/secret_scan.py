"""Secret detection in text, with a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each one on its length, character class
transitions, dictionary word coverage, document path and surrounding context. It is trained on
labelled findings and then compiled to a single SQL expression, so scanning and redaction use only
built-in functions and need no Python workers.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.scratch import materialize_as_parquet

MASK = "[SECRET]"
CONTEXT_CHARACTERS = 48

_CREDENTIAL_NAME = "password|passwd|passphrase|pwd|pass|secret|token|key|credentials?"
_TOKEN = "[A-Za-z0-9_+/-]"
_CANDIDATE_PATTERNS = (
    # A private key, including its body.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:[\s\S]{0,16384}?-----END [A-Z ]{0,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+){0,400})",
    # A JSON web token.
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    # The password in a URL.
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s@/]{4,256}+(?=@)",
    # A value assigned to a name like "password". The first lookbehind is a cheap prefilter.
    rf"""(?<=[:=][ "']{{0,2}})(?<=(?i:{_CREDENTIAL_NAME})["']? ?[:=] ?["']?)[^\s"',;]{{6,}}+""",
    # Any long token containing a digit or a lowercase-to-uppercase transition.
    rf"(?={_TOKEN}{{16}})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}++(?:={{1,2}}(?!\w))?",
)
CANDIDATE_PATTERN = f"(?<!{_TOKEN})(?:{'|'.join(_CANDIDATE_PATTERNS)})"
# Candidates have at least four characters, so this many per side cover the context window.
_CONTEXT_PARTS = math.ceil(CONTEXT_CHARACTERS / 4)

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account action admin api app application array auth base buffer build builder cache
    change check class client code column common component config connection content context
    controller count create customer data database default delete demo dev document dummy element
    enter env environment error event example factory fake field file filter folder format function
    get group handler header here home http image index info input insert instance internal item
    json key last length library license line list load local location login main manager max
    message method model module name network new none null number object option order output page
    parser pass password path placeholder private process product profile project property provider
    public query read record redacted release remove replace report request resource response result
    sample schema secret server service session set setting size source state static status storage
    store stream string system table target task template test text the this time todo token type
    update user util value variable version view with word worker write your
""".split()
_DICTIONARY_WORD = "|".join(sorted(DICTIONARY, key=len, reverse=True))

# Publicly documented key and token prefixes.
_KNOWN_PREFIX = (
    r"^(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|hf_|npm_|[sr]k_(?:live|test)_|sk-|xox[abprs]-"
    r"|eyJ|-----BEGIN)"
)
_CREDENTIAL_CONTEXT = (
    rf"(?i)(?:{_CREDENTIAL_NAME}|bearer|basic|auth\w*)(?: is)?\W{{0,6}}$"
)
_BENIGN_CONTEXT = (
    r"(?i)(?:commit|revision|sha\d*|md5|hash|checksum|digest|integrity|etag|uuid|(?<![a-z])id"
    r"|order|version|base64)\W{0,6}$"
)
_EXAMPLE_WORD = r"(?i)\b(?:example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_CONFIG_PATH = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.pem$|\.ya?ml$|\.properties$"
)
_BENIGN_PATH = r"(?i)test|example|sample|fixture|mock|docs?/|readme|[.-]lock|\.sum$"
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def extract_finding_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build feature columns from a candidate, its surrounding text and its document path."""
    length = F.greatest(F.length(value), F.lit(1))

    def match_coverage(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        - 1 / length,
        "digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_coverage("[0-9]+"),
        "separators": match_coverage(r"[-_/.(){}<>\[\]]+"),
        "dictionary_coverage": match_coverage(_DICTIONARY_WORD, F.lower(value)),
        "known_prefix": value.rlike(_KNOWN_PREFIX),
        "settings_path": path.rlike(_CONFIG_PATH),
        "harmless_path": path.rlike(_BENIGN_PATH),
        "credential_before": before.rlike(_CREDENTIAL_CONTEXT)
        | before.rlike(r"://[^\s:/@]*:$"),
        "harmless_before": before.rlike(_BENIGN_CONTEXT),
        "example_nearby": F.concat_ws(" ", before, after).rlike(_EXAMPLE_WORD),
    }
    return {
        name: F.coalesce(x.cast("double"), F.lit(0.0)) for name, x in features.items()
    }


@dataclass(frozen=True)
class SecretForest:
    """A random forest as SQL over the feature array `x`: the fraction of trees voting secret."""

    sql: str

    def scores(self, features_col: str) -> Column:
        """Score each feature array in an array-of-arrays column."""
        return F.expr(f"transform({features_col}, x -> {self.sql})")


def train(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train the random forest on at most `max_findings` labelled findings.

    Expects `value`, its `before` and `after` context, `path` and the boolean `is_secret`. Rows with
    a null value or label are dropped. If none remain, the model flags every candidate as a secret.
    """
    labelled_df = findings.dropna(subset=["value", "is_secret"])
    features = _build_feature_array(
        F.col("value"), F.col("before"), F.col("after"), F.col("path")
    )
    train_df = materialize_as_parquet(
        labelled_df.orderBy(F.xxhash64("value", "before", "after", "path", "is_secret"))
        .limit(max_findings)
        .select(
            features.alias("features"), F.col("is_secret").cast("double").alias("label")
        )
    )
    if not train_df.count():
        return SecretForest("1D")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    ).fit(train_df.withColumn("features", array_to_vector("features")))
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretForest(f"({' + '.join(tree_exprs)}) / {num_trees}")


def scan(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate in the full `text`; `path` names an optional file path column.

    Output columns are `doc_id`, `start` (zero-based character offset), `length`, `fingerprint`
    (SHA-256 of the value, which is itself omitted), `score` and `is_secret` (score >= `threshold`).
    Null and empty texts have no candidates, and a null path provides no signal. Duplicate rows and
    rows with a null id are all reported. Other columns are ignored, and empty input yields no rows.
    """
    scored_df = _score_candidates(
        documents.filter(F.col("text").rlike(CANDIDATE_PATTERN)), forest, path
    )
    findings_df = scored_df.select(
        F.col("row.doc_id"),
        F.xxhash64("row.text").alias("content"),
        F.posexplode_outer(F.arrays_zip("parts", "scores")).alias("number", "found"),
    ).select(
        "doc_id",
        "content",
        "number",
        F.length("found.parts.before").alias("skipped"),
        F.length("found.parts.value").alias("length"),
        F.sha2("found.parts.value", 256).alias("fingerprint"),
        F.col("found.scores").alias("score"),
    )
    # Duplicate rows share a window partition and inflate the running sum, so divide by their count.
    doc_window = Window.partitionBy("doc_id", "content").orderBy("number")
    num_copies = F.count("*").over(
        doc_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    end = (
        F.sum(F.col("skipped") + F.col("length")).over(doc_window) / num_copies
    ).cast("long")
    return findings_df.select(
        "doc_id",
        (end - F.col("length")).alias("start"),
        "length",
        "fingerprint",
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets `scan` detects in `text`, keeping all rows and columns. Does not shuffle."""

    def redact_part(part: Column, score: Column) -> Column:
        return F.concat(
            part["before"], F.when(score >= threshold, MASK).otherwise(part["value"])
        )

    redacted = F.concat(
        F.array_join(F.zip_with("parts", "scores", redact_part), ""), "tail"
    )
    scored_df = _score_candidates(documents, forest, path)
    return scored_df.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _build_feature_array(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    width = F.lit(CONTEXT_CHARACTERS)
    features = extract_finding_features(
        value, F.right(before, width), F.left(after, width), path
    )
    return F.array(*features.values())


def _with_context(part: Column, place: Column) -> Column:
    """Extend `before` and `after` of the part at index `place` across neighbouring candidates."""
    width = F.lit(CONTEXT_CHARACTERS)
    num_preceding = F.least(place, F.lit(_CONTEXT_PARTS))
    preceding = F.transform(
        F.slice("parts", place - num_preceding + 1, num_preceding),
        lambda neighbour: F.concat(neighbour["before"], neighbour["value"]),
    )
    following = F.transform(
        F.slice("parts", place + 2, _CONTEXT_PARTS),
        lambda neighbour: F.concat(neighbour["value"], neighbour["after"]),
    )
    return F.struct(
        F.right(F.concat_ws("", preceding, part["before"]), width).alias("before"),
        part["value"].alias("value"),
        F.left(F.concat_ws("", part["after"], following), width).alias("after"),
    )


def _score_candidates(
    documents: DataFrame, forest: SecretForest, path: str | None
) -> DataFrame:
    """Split each `row`'s text into `parts` ending in a candidate and a `tail`, and add `scores`."""
    text = F.col("row.text")
    file_path = F.col("row")[path] if path else F.lit("")
    gaps = F.when(F.size("value") > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
        F.array(text)
    )
    parts = F.arrays_zip(
        F.slice("gaps", 1, F.size("value")).alias("before"),
        "value",
        F.slice("gaps", 2, F.size("value")).alias("after"),
    )
    features = F.transform(
        F.transform("parts", _with_context),
        lambda part: _build_feature_array(
            part["value"], part["before"], part["after"], file_path
        ),
    )
    return (
        documents.select(F.struct("*").alias("row"))
        .withColumn("value", F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0))
        .withColumn("gaps", gaps)
        .select("row", parts.alias("parts"), F.element_at("gaps", -1).alias("tail"))
        .withColumn("features", features)
        .withColumn("scores", forest.scores("features"))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next debug string line to nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))}D"
    feature, threshold = _SPLIT.fullmatch(line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
