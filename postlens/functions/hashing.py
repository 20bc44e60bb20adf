"""Hash buckets for words and the reproducible train/hold-out split.

Buckets use Spark SQL's ``hash``: signed 32-bit MurmurHash3 (x86_32) with
seed 42 in which every byte after the last whole 4-byte block is mixed in as
a block of its own. This is the variant the classic MLlib ``HashingTF`` used,
so bucket numbers stay stable across Spark versions; today's
``ml.feature.HashingTF`` treats trailing bytes differently and is not used.

The split puts a row in training when the first eight hexadecimal digits of
``md5('<seed>:<post_id>')``, read as an unsigned integer, are below 60 modulo
100. It depends on nothing but the id, so it ignores partitioning, survives
recomputation after a lost executor and keeps repeated ids on one side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MURMUR3_SEED = 42
TRAIN_PERCENT = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_bucket(word: Column | str, width: int | Column) -> Column:
    """Bucket of a word in ``[0, width)``."""
    w = width if isinstance(width, Column) else F.lit(int(width))
    return F.pmod(F.hash(_col(word)), w).cast("int")


def id_digest_text(post_id: Column | str, seed: int = 5) -> Column:
    """The MD5 digest of ``'<seed>:<post_id>'`` as 32 lower-case hexadecimal digits."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(post_id).cast("string")))


def id_digest(post_id: Column | str, seed: int = 5) -> Column:
    """The first eight hexadecimal digits of a post id's seeded MD5 digest, as an unsigned integer."""
    return F.conv(F.substring(id_digest_text(post_id, seed), 1, 8), 16, 10).cast("bigint")


def split_side(post_id: Column | str, seed: int = 5, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` or ``'test'`` for a post id."""
    return F.when(id_digest(post_id, seed) % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def duckdb_split_side(id_expr: str, seed: int = 5, train_percent: int = TRAIN_PERCENT) -> str:
    value = f"(('0x' || substr(md5('{int(seed)}:' || CAST({id_expr} AS VARCHAR)), 1, 8))::UBIGINT)"
    return f"CASE WHEN {value} % 100 < {int(train_percent)} THEN 'train' ELSE 'test' END"


def _u32(expr: str) -> str:
    return f"(({expr}) % 4294967296::UBIGINT)"


def _rotl(expr: str, r: int) -> str:
    return f"((({expr}) << {r}) % 4294967296::UBIGINT | (({expr}) >> {32 - r}))"


def _mix(h: str, k: str) -> str:
    k1 = _u32(f"({k}) * 3432918353::UBIGINT")
    k1 = _u32(f"{_rotl(k1, 15)} * 461845907::UBIGINT")
    h1 = f"xor({h}, {k1})"
    return _u32(f"{_rotl(h1, 13)} * 5::UBIGINT + 3864292196::UBIGINT")


def duckdb_word_bucket_ctes(words_cte: str, width_expr: str, out_cte: str = "word_buckets", prefix: str = "mm") -> str:
    """DuckDB CTEs giving ``out_cte(word, bucket)`` for the words of ``words_cte(word)``.

    The words are ASCII, so ``ascii()`` of each character is its byte.
    """
    blocks = (
        "list_transform(range(len(word) // 4), lambda j: "
        "(ascii(substr(word, 4*j+1, 1)) + ascii(substr(word, 4*j+2, 1)) * 256 "
        "+ ascii(substr(word, 4*j+3, 1)) * 65536 + ascii(substr(word, 4*j+4, 1)) * 16777216)::UBIGINT)"
    )
    tail = "list_transform(range((len(word) // 4) * 4, len(word)), lambda i: ascii(substr(word, i+1, 1))::UBIGINT)"
    reduce = f"list_reduce([{MURMUR3_SEED}::UBIGINT] || {blocks} || {tail}, lambda h, k: {_mix('h', 'k')})"
    f1 = "xor(h0, len(word)::UBIGINT)"
    f2 = "xor(h1, h1 >> 16)"
    f3 = _u32("h2 * 2246822507::UBIGINT")
    f4 = "xor(h3, h3 >> 13)"
    f5 = _u32("h4 * 3266489909::UBIGINT")
    f6 = "xor(h5, h5 >> 16)"
    return (
        f"{prefix}0 AS (SELECT word, {reduce} AS h0 FROM {words_cte}),\n"
        f"{prefix}1 AS (SELECT word, {f1} AS h1 FROM {prefix}0),\n"
        f"{prefix}2 AS (SELECT word, {f2} AS h2 FROM {prefix}1),\n"
        f"{prefix}3 AS (SELECT word, {f3} AS h3 FROM {prefix}2),\n"
        f"{prefix}4 AS (SELECT word, {f4} AS h4 FROM {prefix}3),\n"
        f"{prefix}5 AS (SELECT word, {f5} AS h5 FROM {prefix}4),\n"
        f"{prefix}6 AS (SELECT word, {f6} AS h6 FROM {prefix}5),\n"
        f"{out_cte} AS (SELECT word, CAST((((CASE WHEN h6 >= 2147483648 THEN h6::BIGINT - 4294967296 "
        f"ELSE h6::BIGINT END) % ({width_expr})) + ({width_expr})) % ({width_expr}) AS INTEGER) AS bucket FROM {prefix}6)"
    )
