"""Find uploads with duplicate content, which the ledger cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.scaling import enable_skew_join
from quayside.operators.staging import IS_DATA_LINE
from quayside.scratch import Scratch

LINES_PER_BLOCK = 1 << 13

# Hashes are XORed in words of this many hex digits, so each word fits a signed 64-bit integer.
_WORD_DIGITS = 15
_N_WORDS = 4


def duplicate_uploads(
    lines: DataFrame, scratch: Scratch, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return each duplicate upload with the lowest ``upload_id`` that has the same data lines.

    Files are never collected into a single partition. An order-independent checksum rules out most
    uploads without shuffling their lines. The remaining candidates get a 240-bit digest: the XOR
    of the SHA-256 hashes of each line combined with its position.
    """
    data_lines = lines.filter(IS_DATA_LINE)
    candidate_lines = data_lines.join(
        scratch.store(_find_candidate_duplicates(data_lines)), "upload_id", "left_semi"
    )
    digests = scratch.store(_compute_content_digests(candidate_lines, lines_per_block))
    originals = digests.groupBy("digest").agg(
        F.min("upload_id").alias("original_upload_id")
    )
    return (
        digests.join(enable_skew_join(originals), "digest")
        .filter("upload_id > original_upload_id")
        .select("upload_id", "original_upload_id", "n_lines")
    )


def _find_candidate_duplicates(data_lines: DataFrame) -> DataFrame:
    """Return the ids of uploads whose order-independent checksum matches another upload's."""
    checksum = F.struct(F.count("*"), F.bit_xor(F.xxhash64("line"))).alias("checksum")
    checksums = data_lines.groupBy("upload_id").agg(checksum)
    duplicate_checksums = checksums.groupBy("checksum").count().filter("count > 1")
    return checksums.join(
        enable_skew_join(duplicate_checksums), "checksum", "left_semi"
    ).select("upload_id")


def _compute_content_digests(data_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Compute an order-sensitive digest of each upload's data lines.

    Consecutive line numbers are assigned block by block to spread large files across partitions.
    """
    blocks = data_lines.withColumn("block", F.floor(F.col("line_no") / lines_per_block))
    running_count = F.sum("count").over(
        Window.partitionBy("upload_id").orderBy("block")
    )
    block_offsets = (
        blocks.groupBy("upload_id", "block")
        .count()
        .select("upload_id", "block", (running_count - F.col("count")).alias("start"))
    )
    position_in_block = F.row_number().over(
        Window.partitionBy("upload_id", "block").orderBy("line_no")
    )
    hash_words = [
        F.conv(
            F.substring("hash", 1 + index * _WORD_DIGITS, _WORD_DIGITS), 16, 10
        ).cast("bigint")
        for index in range(_N_WORDS)
    ]
    return (
        blocks.select(
            "upload_id", "block", "line_no", F.sha2("line", 256).alias("hash")
        )
        .join(block_offsets, ["upload_id", "block"])
        .withColumn(
            "hash", F.sha2(F.concat("hash", F.col("start") + position_in_block), 256)
        )
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.array(*map(F.bit_xor, hash_words)).alias("digest"),
        )
    )
