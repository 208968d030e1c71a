"""A web archive that stores every payload once.

Records keep their exact headers; payload bytes are stored once per SHA-256 digest. The archive is a folder on shared
storage with two tables:

- ``payloads``: ``digest``, ``payload``, ``first_id`` (the smallest record id that holds it).
- ``records``: ``header``, the record's WARC header block as written. Nothing else is kept about a record.

Reading parses the headers, finds each payload by the digest named there and checks it. Of records with equal
payloads of at least ``REVISIT_BYTES`` bytes, that with the smallest id is the response and the others revisit it.

``export_warc`` writes the records as WARC files and ``read_warc`` reads such files back; ``from_responses`` gives revisits
what they share with their response. Each export has an identifier of its own, which its ``info`` record states and which
starts the header of every other record. So records are told apart by it, whatever their payloads contain, and many tasks
can read a file.

Defined results: a null payload is empty. Rows that repeat both the id and the payload of a response are responses too.
A record without an id revisits the smallest id that holds its payload, and is a response if there is none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
RECORD_DATE = "1970-01-01T00:00:00Z"
CRLF = "\r\n"
VERSION = "WARC/1.1"
#: The payload follows the headers of the answer that carried it.
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html{CRLF * 2}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(id_col: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(id_col.cast("string"), F.lit("none")), F.lit(">"))


def _header(record_type: Column) -> Column:
    """The WARC header block of a record, without the empty line that ends it."""
    revisit = record_type == "revisit"
    fields = [
        F.lit(VERSION),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.coalesce(F.col("date"), F.lit(RECORD_DATE))),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("WARC-Target-URI: "), F.translate("url", "\r\n", ""))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.when(revisit, 0).otherwise(F.col("payload_bytes")) + len(HTTP_HEADER)).cast("string")),
    ]
    return F.concat_ws(CRLF, *fields)


def write_archive(records: DataFrame, path: str) -> None:
    """Store records given as ``id``, ``url``, ``payload`` (binary) and, if there is one, ``date``."""
    date = F.col("date").cast("string") if "date" in records.columns else F.lit(None).cast("string")
    payload = F.coalesce("payload", F.lit(b""))
    rows = records.select("id", "url", date.alias("date"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Grouping by the bytes too keeps apart two payloads that would share a digest; reading then reports them.
    rows.groupBy("digest", "payload").agg(F.min("id").alias("first_id")).write.option(
        "compression", "zstd").parquet(f"{path}/payloads")
    firsts = records.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_id")
    repeats = (F.col("payload_bytes") >= REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("first_id"))
    typed = (
        rows.select("id", "url", "date", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
        .join(firsts, "digest")
        .withColumn("record_type", F.when(repeats, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(repeats, F.col("first_id")))
    )
    typed.select(_header(F.col("record_type")).alias("header")).write.parquet(f"{path}/records")


def header_field(name: str) -> Column:
    """A field of the column ``header``, null if the record has none."""
    found = F.regexp_extract("header", f"{CRLF}{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def _record_id(name: str) -> Column:
    return F.nullif(F.regexp_extract(header_field(name), "^<urn:record:(.*)>$", 1), F.lit("none"))


def _header_columns(id_type: str) -> list[Column]:
    """What the column ``header`` says about a record."""
    return [
        _record_id("WARC-Record-ID").cast(id_type).alias("id"), F.col("header"),
        F.regexp_extract(header_field("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("digest"),
        header_field("WARC-Type").alias("record_type"), _record_id("WARC-Refers-To").cast(id_type).alias("refers_to")]


def _intact_payload() -> Column:
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged)


def read_archive(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The original records: ``id``, ``header``, ``payload``, ``digest``, ``record_type`` and ``refers_to``.

    All but the payload comes from the headers. Fails on a record whose payload is missing or does not have its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    records = spark.read.parquet(f"{path}/records").select(*_header_columns(id_type))
    return records.join(payloads, "digest", "left").select(
        "id", "header", _intact_payload().alias("payload"), "digest", "record_type", "refers_to")


def _record_start(export_id: str) -> str:
    return f"{VERSION}{CRLF}WARC-Warcinfo-ID: {export_id}{CRLF}"


def export_warc(archive: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as WARC files, one per partition, to ``path/records``, and what describes them to ``path/info``.

    A revisit record has no payload of its own. Every record ends with two line breaks, which is what separates the lines
    of the text writer here.
    """
    export_id = f"<urn:uuid:{uuid.uuid4()}>"
    info = CRLF.join([VERSION, "WARC-Type: warcinfo", f"WARC-Record-ID: {export_id}", f"WARC-Date: {RECORD_DATE}",
                      "Content-Type: application/warc-fields", "Content-Length: 0"]) + CRLF * 2
    archive.sparkSession.range(1).select(F.lit(info)).coalesce(1).write.option("lineSep", CRLF * 2).text(f"{path}/info")
    fields = F.expr(f"substring(header, {len(VERSION + CRLF) + 1})")
    block = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    archive.select(F.concat(F.lit(_record_start(export_id)), fields, F.lit(CRLF * 2 + HTTP_HEADER), block).alias("value")).write.option(
        "lineSep", CRLF * 2).option("compression", compression).text(f"{path}/records")


def read_warc(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The records of ``export_warc`` as the files hold them, with the columns of ``read_archive``; revisits have a null payload.

    Fails on a record whose payload does not have the digest that its header states.
    """
    info = spark.read.text(f"{path}/info", wholetext=True).select(F.col("value").alias("header")).select(
        header_field("WARC-Record-ID").alias("export_id")).first()
    head = F.substring_index("value", CRLF * 2, 1)
    lines = spark.read.text(f"{path}/records", lineSep=_record_start(info["export_id"])).where("value <> ''")
    found = lines.select(F.concat(F.lit(VERSION + CRLF), head).alias("header"), F.col("value").cast("binary").alias("record"),
                         (F.octet_length(head) + len(CRLF * 2 + HTTP_HEADER)).alias("before"))
    size = header_field("Content-Length").cast("int") - len(HTTP_HEADER)
    records = found.select(*_header_columns(id_type), F.substring("record", F.col("before") + 1, size).alias("payload"))
    return records.select(
        "id", "header", F.when(F.col("record_type") != "revisit", _intact_payload()).alias("payload"),
        "digest", "record_type", "refers_to")


def from_responses(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records in which revisits have the ``columns`` of the response with their digest, such as its payload."""
    shared = F.struct(*columns).alias("shared")
    revisited = records.where("record_type = 'revisit'").select("digest").distinct()
    responses = records.where("record_type = 'response'").join(revisited, "digest", "left_semi").groupBy("digest").agg(
        F.first(shared).alias("shared"))
    own = records.where("record_type = 'response'")
    again = records.where("record_type = 'revisit'").join(responses, "digest", "left")
    return own.unionByName(again.select(*[F.col(f"shared.{c}").alias(c) if c in columns else F.col(c) for c in records.columns]))
