"""Synthetic labelled findings to bootstrap a secret scanner until reviewed ones are available.

Findings are generated from the published formats of credentials and of common false positives.
Every value is random, so none is a real credential. Add reviewed findings with `unionByName`.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.secret_scan import DICTIONARY

# In a format string, {hex:32} expands to 32 random samples from a pool, and {hex:8-40} to 8 to 40.
_POOLS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "small": string.ascii_lowercase,
    "base32": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits + "!#$%&*?",
    "x": "x",
    "star": "*",
    "word": DICTIONARY,
    "Word": [word.title() for word in DICTIONARY],
    "WORD": [word.upper() for word in DICTIONARY],
}

_ISSUED_KEYS = (
    "AKIA{base32:16}",
    "AIza{url64:35}",
    "ghp_{base62:36}",
    "github_pat_{base62:22}_{base62:59}",
    "glpat-{url64:20}",
    "hf_{base62:34}",
    "npm_{base62:36}",
    "sk_live_{base62:24}",
    "sk-{base62:32-48}",
    "xoxb-{digit:12}-{digit:12}-{base62:24}",
    "eyJ{url64:30}.eyJ{url64:40-120}.{url64:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64:64-400}\n-----END PRIVATE KEY-----",
)
_RANDOM_STRINGS = (
    "{hex:32}",
    "{hex:40}",
    "{HEX:32-40}",
    "{hex:64}",
    "{base62:16-48}",
    "{base64:40}",
)
_PASSWORDS = ("{typed:8-20}", "{base62:8-14}", "{small:4-8}{digit:1-4}")
_PLACEHOLDERS = (
    "your_{word}_{word}_here",
    "<{WORD}_{WORD}>",
    "${WORD}_{WORD}",
    "{word}{word}",
    "{word}.{word}_{word}",
    "{word}.get{Word}(",
    "{x:8-40}",
    "{star:6-16}",
    "sk-{x:32}",
)
_IDENTIFIER_FORMATS = (
    "{word}{Word}{Word}{Word}",
    "{Word}{Word}{Word}{digit:1-2}",
    "{word}_{word}_{word}_v{digit}",
    "{word}-{word}-{digit:4}-{digit:2}-{digit:2}",
    "/{word}/{word}/{digit:1-6}/{small:3-9}",
    "{small:8-16}{Word}{small:3-9}",
    "{small:15-24}{digit:1-2}",
    "{digit:16-20}",
    "{digit:4}-{digit:4}-{digit:4}-{digit:4}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
)

_PROSE = ("{small:2-9} {small:2-9} ", "{word} {word} ", "{small:2-9}.\n", "")
_KEY_NAMES = (
    'token = "',
    "API_KEY=",
    '"client_secret": "',
    "secret_access_key = ",
    "Authorization: Bearer ",
    "the {word} key is ",
)
_PASSWORD_NAMES = ('password = "', "DB_PASSWORD=", "passwd: ", "postgres://{word}:")
_DIGEST_NAMES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "md5 ",
    '"etag": "',
    "request_id=",
    "base64,",
)

_GENERIC_PATHS = (
    "",
    "{word}",
    "src/{word}/{word}.py",
    "{word}.log",
    "{small:3}{digit:1-2}",
)
_CONFIG_PATHS = (
    ".env",
    "config/{word}.yaml",
    "deploy/{word}.properties",
    "settings.py",
)
_BENIGN_PATHS = (
    "tests/test_{word}.py",
    "docs/{word}.md",
    "examples/{word}.js",
    "{word}.lock",
)


class _FindingTemplate(NamedTuple):
    is_secret: bool
    values: Sequence[str]
    leads: Sequence[str]
    paths: Sequence[str]
    endings: Sequence[str] = (
        '" {small:2-9} {word}',
        " {small:2-9} {small:2-9}",
        "\n",
        "",
    )


_FINDING_TEMPLATES = (
    _FindingTemplate(
        True,
        _ISSUED_KEYS,
        _PROSE + ("id ",),
        _GENERIC_PATHS + _CONFIG_PATHS + _BENIGN_PATHS,
    ),
    _FindingTemplate(
        True, _ISSUED_KEYS, _KEY_NAMES + _DIGEST_NAMES, _GENERIC_PATHS + _CONFIG_PATHS
    ),
    _FindingTemplate(True, _RANDOM_STRINGS, _KEY_NAMES, _GENERIC_PATHS + _CONFIG_PATHS),
    _FindingTemplate(
        True,
        _RANDOM_STRINGS,
        _KEY_NAMES,
        _GENERIC_PATHS,
        ('" # the example {word}', '"'),
    ),
    _FindingTemplate(True, _PASSWORDS, _PASSWORD_NAMES, _GENERIC_PATHS + _CONFIG_PATHS),
    _FindingTemplate(
        False, _RANDOM_STRINGS, _DIGEST_NAMES + _PROSE, _GENERIC_PATHS + _BENIGN_PATHS
    ),
    _FindingTemplate(
        False,
        _RANDOM_STRINGS + _PASSWORDS,
        _KEY_NAMES,
        _BENIGN_PATHS,
        ('" # dummy', '"'),
    ),
    _FindingTemplate(
        False,
        _PLACEHOLDERS,
        _KEY_NAMES + _PASSWORD_NAMES,
        _GENERIC_PATHS + _CONFIG_PATHS,
    ),
    _FindingTemplate(
        False,
        _IDENTIFIER_FORMATS,
        _PROSE + _DIGEST_NAMES,
        _GENERIC_PATHS + _CONFIG_PATHS,
    ),
)


def generate_synthetic_findings(spark: SparkSession, per_kind: int = 500) -> DataFrame:
    """Generate deterministic labelled findings in the schema expected by `secret_scan.train`."""
    templates = F.array(
        *(
            F.struct(
                F.lit(template.is_secret).alias("is_secret"),
                *(
                    _to_array_literal(getattr(template, name)).alias(name)
                    for name in _FindingTemplate._fields[1:]
                ),
            )
            for template in _FINDING_TEMPLATES
        )
    )
    return (
        spark.range(per_kind * len(_FINDING_TEMPLATES), numPartitions=1)
        .withColumn(
            "kind", templates[(F.col("id") % len(_FINDING_TEMPLATES)).cast("int")]
        )
        .select(
            _render_field("values").alias("value"),
            _render_field("leads").alias("before"),
            _render_field("endings").alias("after"),
            _render_field("paths").alias("path"),
            "kind.is_secret",
        )
    )


def _to_array_literal(choices: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(choices)), "\t")


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return choices[F.pmod(F.hash("id", *seeds), F.size(choices))]


def _render_field(field: str) -> Column:
    """Pick a format from `field` of the row's template and fill its placeholders from the pools."""
    seed = F.lit(field)
    pools = F.map_from_arrays(
        _to_array_literal(list(_POOLS)),
        F.array(*map(_to_array_literal, _POOLS.values())),
    )

    def render_part(part: Column, part_idx: Column) -> Column:
        pool_name, min_count, max_count = (
            F.get(F.split(part, "[:-]"), i) for i in range(3)
        )
        min_count = F.coalesce(min_count.cast("int"), F.lit(1))
        count = _choose_by_hash(
            F.sequence(min_count, F.coalesce(max_count.cast("int"), min_count)),
            seed,
            part_idx,
        )
        samples = F.transform(
            F.array_repeat(pools[pool_name], count),
            lambda pool, i: _choose_by_hash(pool, seed, part_idx, i),
        )
        return F.when(part_idx % 2 == 1, F.array_join(samples, "")).otherwise(part)

    parts = F.split(_choose_by_hash(F.col("kind")[field], seed), "[{}]")
    return F.array_join(F.transform(parts, render_part), "")
