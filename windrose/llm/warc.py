"""WARC archives of web pages, written and read with Spark's own text files.

Reading cuts the files at every line that could begin a record, wherever that
falls in a task's share. From its header each such candidate names the offset
at which its successor must begin. Only candidates that this chain reaches from
the start of the file are records; the others are text inside a payload.
Candidates that follow each other without a gap form a run within a task, and
pointer jumping over runs finds the chain in a few rounds.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrose.llm.sparing_joins import split_by_keys
from windrose.session import new_work_dir, stage

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: What a revisit record of WARC 1.1 must name if its payload equals that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)\r\n")

#: What a candidate tells: its file and share of it, offsets within the share, and its header.
CANDIDATES = (
    "file string, share long, at long, size long, next long, head int, bytes long, "
    "type string, record_id string, refers_to string, target string, digest string, content binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0, date: Column | None = None) -> None:
    """Write one record per page (page_id long, url string, html string) to new files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is a response and
    holds the payload; the others are revisits that refer to it. Smaller payloads are all responses. A null html is an
    empty payload. Rows that repeat the largest page_id are responses, too, as are payloads of pages without any id.
    ``date`` (timestamp) tells when a page was captured; by default, and where it is null, that is now.
    """
    payload = F.coalesce("html", F.lit(""))
    now = F.current_timestamp()
    captured = F.to_utc_timestamp(now if date is None else F.coalesce(date.cast("timestamp"), now), F.current_timezone())
    stamp = F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    rows = pages.select("page_id", "url", stamp, payload.alias("html"), base32_sha1(F.encode(payload, "UTF-8")).alias("digest"))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    latest = stage(latest.where("n > 1").select("digest", "latest"), new_work_dir(pages.sparkSession, "repeated-payloads"))
    # Payloads that occur once, mostly nearly all, are written where they are read.
    repeated, single = split_by_keys(rows, latest, "digest")
    rows = single.withColumn("latest", F.lit(None).cast("long")).unionByName(repeated.join(latest, "digest", "left"))
    size = F.octet_length("html")
    again = F.coalesce((size >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull(), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("latest")))),
        F.when(again, f"WARC-Profile: {SAME_PAYLOAD}"),
        # Blanks and line ends don't belong in an address and would break the header.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("Payload-Length: "), size.cast("string"))),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(size).cast("string")),
    ]
    body = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(END), body)
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _candidates(spark: SparkSession, folder: str, content: bool) -> DataFrame:
    """Every stretch of the files from one MAGIC to the next, in CANDIDATES' columns; offsets count from its share's start."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share, at = None, 0
        for batch in batches:
            rows = []
            for file, start, data in zip(batch["file"], batch["share"], batch["value"]):
                if share != (file, start):
                    share, at = (file, start), 0
                fields, end = {}, 0
                while m := FIELD.match(data, end):
                    fields[m[1].lower()] = m[2].decode("utf-8", "replace")
                    end = m.end()
                length = fields.get(b"content-length", "")
                known = data[end : end + 2] == b"\r\n" and length.isascii() and length.isdigit()
                size = len(MAGIC) + len(data)
                head, n = end + 2, int(length) if known else -1
                digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
                if known and fields.get(b"warc-type") != "revisit":
                    digest = base64.b32encode(hashlib.sha1(data[head : head + n]).digest()).decode()
                after = at + len(MAGIC) + head + n + len(END) if known else None
                shown = int(fields.get(b"payload-length", n)) if known else None
                names = [fields.get(k) for k in (b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-target-uri")]
                rows.append((file, start, at, size, after, head, shown, *names, digest, data if content else None))
                at += size
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CANDIDATES.split(", ")]).astype({"next": "Int64", "bytes": "Int64"})

    # Spark's text reader splits large files; the rows of a share come in order.
    lines = spark.read.option("lineSep", MAGIC).text(folder)
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("share"), F.col("value").cast("binary")
    )
    return lines.mapInPandas(parse, CANDIDATES)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``: type, record_id, refers_to, target, bytes and digest.

    bytes and digest (base32 SHA-1) are those of the payload as found in the file; a revisit has those that its header
    states. Lines in a payload that look like the start of a record, or a whole record in a payload, are not taken for
    one.
    """
    work = new_work_dir(spark, "warc-records")
    seen = stage(_candidates(spark, folder, content=False).drop("content"), f"{work}/candidates")

    # Offsets within the file: each share begins where the earlier ones end. What stands before a file's first MAGIC is
    # cut off as if it were a record, so everything lies one MAGIC too far on.
    shares = seen.groupBy("file", "share").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("file").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("file", "share", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - len(MAGIC)).alias("base"))
    shares = stage(shares, f"{work}/shares")
    # A run: candidates of one share that each begin where the one before says.
    inside = Window.partitionBy("file", "share").orderBy("at")
    placed = (
        seen.join(shares, ["file", "share"])
        .withColumn("breaks", F.coalesce(F.lag("next").over(inside) != F.col("at"), F.lit(True)).cast("int"))
        .withColumn("run", F.struct("share", F.sum("breaks").over(inside).alias("n")))
        .withColumns({"at": F.col("at") + F.col("base"), "next": F.col("next") + F.col("base")})
    )
    placed = stage(placed.where("at >= 0").drop("base", "breaks"), f"{work}/placed")

    runs = placed.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    entries = placed.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    jumps = stage(runs.join(entries, ["file", "next"], "left").select("file", "run", "next", "to"), f"{work}/runs")
    reached = placed.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    leaps, turn = jumps.where("to is not null").select("file", "run", "to"), 0
    found = stage(reached.select("file", "run"), f"{work}/reached-0")
    while not leaps.isEmpty():  # after n rounds, the first 2**n runs of each chain are found, and leaps are as long
        turn += 1
        ahead = found.join(leaps, ["file", "run"]).select("file", F.col("to").alias("run"))
        found = stage(found.union(ahead).distinct(), f"{work}/reached-{turn}")
        further = leaps.select("file", F.col("run").alias("from"), F.col("to").alias("run")).join(leaps, ["file", "run"])
        leaps = stage(further.select("file", F.col("from").alias("run"), "to"), f"{work}/leaps-{turn}")
    entered = found.join(jumps, ["file", "run"]).where("to is not null").select("file", F.col("to").alias("run"), F.col("next").alias("entry"))
    records = placed.join(reached.union(entered), ["file", "run"]).where("at >= entry").drop("entry")
    records = stage(records, f"{work}/records")

    columns = ["type", "record_id", "refers_to", "target", "bytes", "digest"]
    split = records.where("next > at + size")
    if split.isEmpty():
        return records.select(columns)
    return records.where("next <= at + size").select(columns).union(_joined(spark, folder, placed, records, split, shares).select(columns))


def _joined(spark: SparkSession, folder: str, placed: DataFrame, records: DataFrame, split: DataFrame, shares: DataFrame) -> DataFrame:
    """Records whose payload holds MAGIC itself, put together again from their stretches."""
    so_far = Window.partitionBy("file").orderBy("at")
    starts = records.select("file", "at", F.col("at").alias("start"))
    owners = placed.select("file", "at").join(starts, ["file", "at"], "left").withColumn("start", F.last("start", True).over(so_far))
    owners = owners.join(split.select("file", F.col("at").alias("start")), ["file", "start"], "left_semi")
    texts = (
        _candidates(spark, folder, content=True)
        .select("file", "share", "at", "content")
        .join(shares, ["file", "share"])
        .select("file", (F.col("at") + F.col("base")).alias("at"), "content")
        .join(owners, ["file", "at"])
    )

    def digest(parts: pd.Series, head: pd.Series, size: pd.Series) -> pd.Series:
        whole = (MAGIC.encode().join(p["content"] for p in row)[h : h + n] for row, h, n in zip(parts, head, size))
        return pd.Series([base64.b32encode(hashlib.sha1(x).digest()).decode() for x in whole])

    parts = texts.groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("at", "content"))).alias("parts"))
    return split.join(parts.withColumnRenamed("start", "at"), ["file", "at"]).withColumn(
        "digest", F.pandas_udf(digest, "string")("parts", "head", "bytes")
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records that ``write_pages`` has written, as page_id, payload_bytes, payload_digest, record_type and refers_to."""
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_records(spark, folder).select(
        number("record_id").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
