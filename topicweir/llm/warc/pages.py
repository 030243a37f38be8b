"""Archive web pages with payload deduplication, and list the contents of those archives."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from topicweir.llm.batches import text_udf
from topicweir.llm.corpus import text_or_empty
from topicweir.llm.warc.records import payload_digest
from topicweir.llm.warc.source import register_warc
from topicweir.operators.joins import lookup_join
from topicweir.storage import checkpoint

_PAGE_ID_HEADER = "WARC-Page-ID"


def read_archives(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str | None = None,
) -> DataFrame:
    """Read records under ``path`` that match ``where``, with the ``schema`` columns (default: all).

    ``where`` is pushed down to the scan, but later filters are not. Spark 4.1 retains filters pushed
    into a Python data source across every reuse of the same load, which would silently drop rows.
    The DataFrame returned here is safe to reuse.
    """
    register_warc(spark)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.load(path, "warc", schema, minPartitions=parallelism).filter(
        where
    )
    # This predicate is always true but non-deterministic, so it blocks pushdown of later filters.
    return records.filter(spark_partition_id() >= 0)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record for every row of ``page_id``, ``url`` and ``html`` to new files in ``path``.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record,
    and the others become revisit records that refer to it. Smaller pages are always responses. Null
    ids sort last, and rows tied for the smallest id are all responses. A null URL is written as
    ``about:blank``. Other columns are ignored, and empty input produces an empty directory.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("target_uri"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    # Shuffle only the digests, and join only those of duplicate payloads back to the pages.
    duplicate_digests = (
        hashed_pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("n_pages"))
        .filter("n_pages > 1 AND first_id IS NOT NULL")
        .drop("n_pages")
    )
    is_revisit = isnotnull("first_id") & ~col("page_id").eqNullSafe(col("first_id"))
    records = lookup_join(hashed_pages, duplicate_digests, ["content"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        "target_uri",
        create_map(
            *(lit(_PAGE_ID_HEADER), col("page_id").cast("string")),
            *(lit("WARC-Identified-Payload-Type"), lit("text/html")),
        ).alias("headers"),
        "payload",
    )
    register_warc(pages.sparkSession)
    records.write.save(path, "warc", mode="append")


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record written by :func:`archive_pages`, using only the archive files.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. For a revisit,
    they come from the original response, whose page id is given in ``refers_to``.
    """
    page_id = col("headers")[_PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id")
    digest_udf = text_udf(
        lambda batch: pa.array(map(payload_digest, batch.to_pylist())), "string"
    )
    responses = checkpoint(
        _read_records_of_type(
            spark, path, "response", "record_id string, payload binary"
        ).select(
            page_id,
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            digest_udf("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits = checkpoint(
        _read_records_of_type(spark, path, "revisit", "refers_to string").select(
            page_id, "record_type", col("refers_to").alias("record_id")
        )
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
        .join(revisits.select("record_id").distinct(), "record_id", "left_semi")
    )
    resolved = lookup_join(revisits, originals, ["record_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def _read_records_of_type(
    spark: SparkSession, path: str, record_type: str, extra_columns: str
) -> DataFrame:
    schema = f"record_type string, headers map<string, string>, {extra_columns}"
    return read_archives(spark, path, col("record_type") == record_type, schema)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive the record id of its response."""
    digest = md5(concat_ws(":", F.hex("content"), page_id_col))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.*)$"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
