"""A web archive that stores equal payloads once.

Payload bytes are kept under their SHA-256 digest. Record headers are kept
apart, exactly as a WARC file has them. Joining the two gives the original
records back; the digest of the bytes read is checked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.storage import stored

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: four characters for every five hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def header_text(fields: dict[str, Column]) -> Column:
    """WARC header lines up to the blank line; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), F.concat_ws("", *lines), F.lit(END))


def write_archive(pages: DataFrame, folder: str, fetched_at: Column | None = None) -> None:
    """Write ``payloads`` and ``headers`` below a new folder.

    ``pages`` has a unique page_id, url and html; further columns are ignored. A
    null html is an empty payload, a null url leaves out the target. Of pages
    with equal payloads the one with the largest page_id is the response, the
    others revisit it. ``fetched_at`` gives the records' dates; without it they are
    dated by the time of writing. Of repeated rows each gives a record, and the
    payload is stored once.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp() if fetched_at is None else fetched_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", "url", date.alias("date"), payload.alias("payload"), F.sha2(payload, 256).alias("address"), F.col("html").isNull().alias("missing"))
    described = rows.select("page_id", "url", "date", "address", "missing", F.octet_length("payload").cast("bigint").alias("length"),
                            base32_sha1(F.col("payload")).alias("digest"))
    holders = rows.groupBy("address").agg(F.max("page_id").alias("holder"))
    repeated = stored(rows.groupBy(F.col("page_id").alias("again")).count().where("count > 1").select("again"), "repeated")
    # One small row per distinct payload decides; the bytes stay where they are read.
    bytes_once = rows.join(holders.select("holder"), rows["page_id"] == F.col("holder"), "left_semi")
    again = F.col("page_id") == F.col("again")
    # Without repeated rows the pages need no second reading.
    if not repeated.isEmpty():
        bytes_once = bytes_once.join(repeated, again, "left_anti").union(bytes_once.join(repeated, again, "left_semi").dropDuplicates(["address"]))
    bytes_once.select("address", "payload").write.option("compression", "zstd").parquet(f"{folder}/payloads")
    revisit = F.col("page_id") != F.col("holder")
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    head = header_text({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record(F.col("page_id")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", ""),
        "WARC-Refers-To": F.when(revisit, record(F.col("holder"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, F.lit(0)).otherwise(F.col("length")),
    })
    (described.join(holders, "address").select("page_id", "address", "missing", F.col("holder"), head.alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def checked_payload() -> Column:
    """The payload; one whose digest does not match its address fails the job."""
    return F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")))


def original_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page_id and html of every archived page, copies included, as they were before archiving."""
    headers = spark.read.parquet(f"{folder}/headers").select("page_id", "address", "missing")
    return (headers.join(spark.read.parquet(f"{folder}/payloads"), "address")
            .select("page_id", F.when(~F.col("missing"), checked_payload().cast("string")).alias("html")))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records: page_id, record (the bytes of a WARC record), and the payload it stands for.

    A revisit record has no bytes of its own; its ``payload`` is null and
    ``holder`` names the page that has it. A payload whose digest does not match
    its address fails the job.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads")
    own = headers.where("page_id = holder").join(payloads, "address").select("page_id", "holder", "header", checked_payload().alias("payload"))
    others = headers.where("page_id <> holder").select("page_id", "holder", "header", F.lit(None).cast("binary").alias("payload"))
    end = F.lit(END + END).cast("binary")
    body = F.coalesce("payload", F.lit(b""))
    return own.union(others).withColumn("record", F.concat(F.col("header").cast("binary"), body, end))


def field(header: Column, name: str) -> Column:
    """A header's value, null where the record lacks it."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive says of each page: type, payload size and digest, and the page it refers to.

    Sizes and digests of responses are computed from the bytes read; revisits
    take them from the response they refer to.
    """
    held = spark.read.parquet(f"{folder}/payloads").select("address", checked_payload().alias("payload")).select(
        "address", F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    headers = spark.read.parquet(f"{folder}/headers")
    refers = F.regexp_extract(F.coalesce(field(F.col("header"), "WARC-Refers-To"), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    return (headers.select("page_id", "address", field(F.col("header"), "WARC-Type").alias("record_type"),
                           F.when(refers != "", refers).cast("bigint").alias("refers_to"))
            .join(held, "address").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
