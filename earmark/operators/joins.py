"""Join strategies for skewed keys and inputs of very different sizes."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators.rows import estimated_bytes

# Maximum number of hot keys to salt; adaptive query execution handles milder skew.
_MAX_HOT_KEYS = 100
_SALTS_PER_PARTITION = 16
# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast at 16 MB of rows.
_SIEVE_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    Uses a broadcast join if an eligible side fits the session's threshold, otherwise a salted join.
    """
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    if how == "inner" and _is_broadcastable(rows):
        return F.broadcast(rows).join(table, key, how)
    return salted_join(rows, table, key, by, how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, by: str, how: str
) -> DataFrame:
    """Join like :func:`lookup`, but always use salting regardless of input size.

    Hot keys are detected with a sketch. Their rows are salted by hashing the ``by`` column, and
    the matching ``table`` rows are replicated for each salt. Replication adds only a few rows
    per shuffle partition.
    """
    salt_counts = _get_hot_key_salt_counts(rows, F.xxhash64(key))
    salt_count_map = F.create_map(
        *map(F.lit, chain.from_iterable(salt_counts.items()))
    ).cast("map<bigint, int>")
    num_salts = F.coalesce(salt_count_map[F.xxhash64(key)], F.lit(1))
    salted = rows.withColumn("_salt", F.pmod(F.hash(by), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, other: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the ``rows`` whose key exists in ``other``, using null-safe equality."""
    return _filter_by_key(rows, other, key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the ``rows`` whose key does not exist in ``other``, using null-safe equality."""
    return _filter_by_key(rows, other, key, "left_anti")


def anti_join_wide(
    rows: DataFrame, other: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Apply :func:`anti_join` to wide stored rows that are cheaper to scan twice than to shuffle.

    If ``other`` is much smaller, only the rows that may match are shuffled. Otherwise, only
    the rows that may be unmatched are shuffled.
    """
    if _is_broadcastable(other.select(*key)):
        return anti_join(rows, other, key)
    if 2 * estimated_bytes(other) < estimated_bytes(rows):
        false_positives = anti_join(prefilter_by_keys(rows, other, *key), other, key)
        return prefilter_by_keys(rows, other, *key, how="left_anti").union(
            false_positives
        )
    unmatched_keys = anti_join(rows.select(*key), other, key)
    return anti_join(prefilter_by_keys(rows, unmatched_keys, *key), other, key)


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, *key: str, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of the keys in ``other``, without shuffling ``rows``.

    Use this on wide rows before an exact join; key types must match on both sides. There are no
    false negatives. Each key sets three bits in a fixed-size filter, so the false positive rate is
    under 1% at four million keys and reaches 100% at a billion. ``how="left_anti"`` returns the
    rejected rows instead.
    """
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    word_index = key_hash.bitwiseAND(_SIEVE_WORDS - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def get_existing_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose id exists in ``batch``.

    Spark cannot broadcast the left side of an anti-join or outer join, so joining a batch
    directly to a table would shuffle the table. With this step, a small batch is broadcast
    and the table is only scanned; a large batch falls back to a sort-merge join.
    """
    return table.join(batch.select("id").distinct(), "id", "left_semi")


def filter_new_rows(
    batch: DataFrame, table: DataFrame, by: str | None = None
) -> DataFrame:
    """Return the rows of ``batch`` whose id does not exist in ``table``.

    If the batch has duplicate ids, set ``by`` to a column that distinguishes them, for salting.
    """
    existing_ids = get_existing_rows(batch, table.select("id"))
    if by:
        return lookup(batch, existing_ids, "id", by, "left_anti")
    return batch.join(existing_ids, "id", "left_anti")


def _is_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def _get_hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to a salt count proportional to its share of the rows."""
    total_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sketch = F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    top_keys, row_count = rows.agg(sketch, F.count("*")).first()
    salt_counts = {
        hash_value: count * total_salts // row_count for hash_value, count in top_keys
    }
    return {
        hash_value: num_salts
        for hash_value, num_salts in salt_counts.items()
        if num_salts > 1
    }


def _filter_by_key(
    rows: DataFrame, other: DataFrame, key: tuple[str, ...], how: str
) -> DataFrame:
    other_keys = other.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return rows.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key],
        how,
    )
