"""Write web pages as WARC records with deduplicated payloads, and read them back.

Among pages with the same payload, the one with the lowest id becomes a ``response`` and the others become ``revisit``
records that reference it. Payloads under 100 bytes are smaller than such a reference, so they are always stored.

Edge cases: null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace and control
characters in URLs are percent-encoded. Null ids sort last. Ties on id and payload are broken by URL, and exact
duplicate rows are each written under the same record id. An empty DataFrame produces an empty directory. Texts are
never truncated. Extra columns are ignored, regardless of their names.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    when,
)

from turnfold.llm.documents import materialize_lookup
from turnfold.llm.warc_source import read_warc, write_warc
from turnfold.workspace import materialize

MIN_REVISIT_BYTES = 100

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_INVALID_URL_CHARS = r"[\x00-\x20\x7F]"


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to the current time."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    sort_key = struct(
        col("page_id").isNull().alias("unnamed"), "page_id", _target_uri().alias("uri")
    )
    hashed = pages.select(sort_key.alias("page"), payload.alias("payload")).withColumn(
        "digest", sha2("payload", 256)
    )
    originals = (
        hashed.where(length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = col("original") != col("page")
    records = hashed.join(materialize_lookup(originals), "digest", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page").alias("record_id"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("page.uri").alias("target_uri"),
        col("page.page_id").cast("string").alias("page_id"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(_HTTP_HEAD), length("payload").cast("string")).alias("http_head"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read archived pages as ``page_id``, ``target_uri``, ``record_type``, ``content`` and ``refers_to`` (a page id).

    ``content`` is an expression over ``payload`` and defaults to the payload itself. It is evaluated before the join,
    so revisits are joined only with its result. It is null for a revisit whose response is in another archive.
    """
    page_cols = ["page_id", "target_uri", "record_type"]
    responses = read_warc(
        spark, path, [*page_cols, "record_id", "payload"], "record_type = 'response'"
    )
    content = (col("payload") if content is None else content).alias("content")
    responses = materialize(responses.select(*page_cols, "record_id", content))
    revisits = read_warc(
        spark, path, [*page_cols, "refers_to"], "record_type = 'revisit'"
    )
    revisits = materialize(revisits.withColumnRenamed("refers_to", "record_id"))
    originals = (
        responses.join(
            materialize_lookup(revisits.select("record_id").distinct()),
            "record_id",
            "semi",
        )
        .selectExpr("record_id", "content", "page_id AS refers_to")
        .dropDuplicates(["record_id"])
    )
    return responses.unionByName(
        revisits.join(originals, "record_id", "left"), True
    ).drop("record_id")


def _target_uri() -> Column:
    def percent_encode(character: Column) -> Column:
        return when(
            character.rlike(_INVALID_URL_CHARS),
            format_string("%%%02X", F.ascii(character)),
        ).otherwise(character)

    url = coalesce(make_valid_utf8(col("url").cast("string")), lit("about:blank"))
    return when(
        url.rlike(_INVALID_URL_CHARS),
        array_join(transform(split(url, ""), percent_encode), ""),
    ).otherwise(url)


def _record_id(page_col: str) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference a response that is not yet written."""
    name_hash = md5(concat(to_json(page_col), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
