"""Write web pages to WARC archives with payload deduplication, and list archived pages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.survivors import skew_safe_left_join, materialise_with_row_no
from millrace.llm.warc.reading import read_records
from millrace.llm.warc.records import CHUNK_BYTES
from millrace.llm.warc.writing import chunk_payloads, write_archives
from millrace.sources.workspace import materialize, release

PAGE_ID_FIELD = "Page-ID"

# The WARC profile URI for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(*col_names: str) -> Column:
    """Build a name-based UUID from the given columns, so ids are stable across task retries."""
    hex_digest = F.md5(F.to_json(F.struct(*col_names)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters. A null or empty URL becomes "about:blank"."""

    def percent_encode(char: Column) -> Column:
        return F.when(char <= " ", F.format_string("%%%02X", F.ascii(char))).otherwise(
            char
        )

    encoded_url = F.array_join(F.transform(F.split(url, ""), percent_encode), "")
    encoded_if_needed = F.when(url.rlike(r"[\x00-\x20]"), encoded_url)
    return F.coalesce(encoded_if_needed, F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_record_headers(captures_df: DataFrame, date: str) -> DataFrame:
    """Build each capture's record header. Rows that share a payload must have ``original`` set."""
    is_revisit = F.expr("coalesce(original.row_no != row_no, FALSE)")
    revisit_fields = {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _target_uri(F.col("url")),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    per_row_id = F.when(
        is_revisit | F.isnotnull("small"), _record_id("record_id", "row_no")
    )
    return captures_df.select(
        F.coalesce(per_row_id, "record_id").alias("record_id"),
        F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values())).alias(
            "fields"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, "size")
        .cast("binary")
        .alias("http_header"),
        F.when(is_revisit, 0).otherwise(F.col("size")).alias("payload_bytes"),
        "payload_sha1",
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes
    the response, and the others become revisits that refer to it. Payloads are compared by SHA-256
    because SHA-1 is open to collision attacks. Records are dated `captured_at`, which defaults to
    the current time.

    Null HTML is treated as empty, and very long HTML is split into chunks after it is read. Null
    ids sort first and are omitted from the record. If several rows share the largest id, even fully
    identical rows, exactly one becomes the response, chosen by a hash of the URL. A null or empty
    URL becomes "about:blank". Other columns are ignored, and empty input produces an archive with
    no records.
    """
    payload_expr = "coalesce(binary(string(html)), X'') payload"
    payloads_df = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", payload_expr
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_id = _record_id("page_id", "url", "content")
    size = F.length("payload")
    # Small payloads are not deduplicated, so each row keeps its own bytes, keyed by row number.
    small_payload = F.when(size < min_revisit_bytes, F.col("payload"))
    payload_cols = {
        "size": size,
        "payload_sha1": F.unhex(F.sha1("payload")),
        "small": small_payload,
    }
    captures_df = materialise_with_row_no(
        payloads_df.withColumns({"record_id": record_id, **payload_cols}).drop(
            "payload"
        )
    )

    original = F.max(F.struct("page_id", "record_id", "row_no")).alias("original")
    by_content = captures_df.filter("small IS NULL").groupBy("content")
    duplicates_df = materialize(
        by_content.agg(original, F.count("*").alias("copies")).filter("copies > 1")
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sources = [
        (payloads_df.filter(size >= min_revisit_bytes), record_id, F.col("payload")),
        (
            captures_df.filter("small IS NOT NULL"),
            _record_id("record_id", "row_no"),
            F.col("small"),
        ),
    ]
    chunks_df = DataFrame.union(
        *[chunk_payloads(*source, chunk_bytes) for source in sources]
    )
    write_archives(
        _build_record_headers(
            skew_safe_left_join(captures_df, duplicates_df, "content"), date
        ),
        chunks_df,
        folder,
    )
    release(captures_df, duplicates_df)


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the response and revisit records under `folder`, using only the archive contents.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    response's page id), ``url`` and ``intact``. A revisit inherits the length, digest and integrity
    flag of the payload it refers to, or nulls if that payload is not in the archives.
    """
    payload_cols = ["payload_bytes", "payload_digest", "intact"]
    raw_records_df = read_records(spark, folder).filter(
        "record_type IN ('response', 'revisit')"
    )
    records_df = materialise_with_row_no(
        raw_records_df.selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) page_id",
            "IF(record_type = 'revisit', fields['warc-refers-to'], record_id) original_id",
            "fields['warc-target-uri'] url",
            "record_type",
            *payload_cols,
        )
    )
    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'").drop(*payload_cols)
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("original")
    originals_df = (
        responses_df.groupBy("original_id")
        .agg(original)
        .select("original_id", "original.*")
    )
    resolved_df = skew_safe_left_join(
        revisits_df, originals_df, "original_id", narrow=False
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "intact",
    )
