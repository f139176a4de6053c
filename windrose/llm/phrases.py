"""Phrase collocations: which words occur together far more often than apart.

Every word opens one window of the words that follow it, padded where its piece
of text ends. Only these longest windows are counted; a ROLLUP over their
columns sums them up to all shorter phrases at once, since a phrase occurs
wherever a window begins with it.

Windows end early where they can't matter: a first pass counts hashes of single
words and word pairs, and a phrase is never more frequent than a pair inside it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrose.llm.chunks import batches
from windrose.session import new_work_dir, stage

#: Words in the longest phrase.
LONGEST = 5
WORDS = [f"w{i + 1}" for i in range(LONGEST)]
#: Characters that end a piece of text; no phrase goes over them. Blanks and tabs part words.
ENDS = ".,;:!?\n\x0b\x0c\r"
#: Characters of text worked on at a time.
BATCH = 1 << 20
#: Rows handed to Spark at a time.
ROWS = 1 << 16
#: Bits for each frequent word or pair in the filter, and its size at most: beyond it more windows are counted in vain.
BITS_EACH, MOST_BITS = 16, 1 << 26

_ALIKE = bytes.maketrans(f"{ENDS}\t".encode(), b"." * len(ENDS) + b" ")
_END = regex.compile(f"[{ENDS}]")

#: For a language: hash of each distinct word, the text as places in their list (0: end of a piece), and the words.
Text = tuple[np.ndarray, np.ndarray, list[bytes]]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about BATCH characters that end where a piece does."""
    at = 0
    while at < len(text):
        end = _END.search(text, at + BATCH) if len(text) - at > BATCH else None
        stop = end.end() if end else len(text)
        yield text[at:stop]
        at = stop


def _read(texts: pd.DataFrame) -> Iterator[tuple[str, Text]]:
    """The words of all texts, by language and in batches of bounded size."""
    for lang, own in texts.groupby("lang")["text"]:
        parts = [part for text in own if text for part in _parts(text)]
        for start, stop in batches(parts, BATCH):
            data = ".".join(parts[start:stop]).encode("utf-8", "replace").lower().translate(_ALIKE)
            place: dict[bytes, int] = defaultdict(count().__next__)
            place[b"."]  # an end of a piece is number 0
            words = data.replace(b".", b" . ").split()
            ids = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "replace"))
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in place), np.uint64, len(place))
            yield lang, (hashes, ids, list(place))


def _pair_keys(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _mix(hashes[a] * np.uint64(0x9E3779B97F4A7C15) + hashes[b])


def _count_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often the hash of each word and each pair of neighbours occurs, summed up within a batch."""
    for frame in frames:
        for _, (hashes, ids, _) in _read(frame):
            pairs = ids[:-1] << 32 | ids[1:]
            pairs, n = np.unique(pairs[(ids[:-1] > 0) & (ids[1:] > 0)], return_counts=True)
            keys = np.concatenate([hashes[1:], _pair_keys(hashes, pairs >> 32, pairs & 0xFFFFFFFF)])
            yield pd.DataFrame({"key": keys.view(np.int64), "n": np.concatenate([np.bincount(ids, minlength=len(hashes))[1:], n])})


def _filter_bits(docs: DataFrame, least: int) -> np.ndarray:
    """A Bloom filter with one hash: bits that are set for every word and pair that occurs ``least`` times or more."""
    spark = docs.sparkSession
    keys = docs.mapInPandas(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    keys = stage(keys.where(F.col("n") >= least).select("key"), new_work_dir(spark, "frequent-keys"))
    bits = 64
    while bits < min(MOST_BITS, BITS_EACH * keys.count()):
        bits *= 2
    slot = F.shiftrightunsigned("key", 65 - bits.bit_length())
    rows = keys.select(F.shiftright(slot, 6).cast("int").alias("at"), F.lit(1).cast("long").alias("one"), slot.alias("slot"))
    rows = rows.groupBy("at").agg(F.expr("bit_or(shiftleft(one, cast(slot & 63 as int)))").alias("bits"))
    found = rows.toPandas()  # at most MOST_BITS / 64 rows, whatever the input
    out = np.zeros(bits // 64, np.int64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(65 - (64 * len(bits)).bit_length())
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _window_counter(bits: Callable[[], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Count the padded window that each word opens; rare words only add to the window without words."""
        known = bits()
        for frame in frames:
            for lang, (hashes, ids, words) in _read(frame):
                frequent = _is_set(known, hashes)[ids] & (ids > 0)
                goes_on = frequent[:-1] & frequent[1:]
                goes_on[goes_on] = _is_set(known, _pair_keys(hashes, ids[:-1][goes_on], ids[1:][goes_on]))
                goes_on = np.append(goes_on, np.zeros(LONGEST, bool))
                opens = np.flatnonzero(ids)
                columns, code, inside = [], np.zeros(len(opens), np.int64), frequent[opens]
                for k in range(LONGEST):
                    column = np.zeros(len(opens), np.int64)
                    column[inside] = ids[opens[inside] + k]
                    code = pd.factorize(code << 32 | column)[0]  # equal numbers: equal windows up to here
                    columns.append(column)
                    inside = inside & goes_on[opens + k]
                if len(opens):
                    first = np.empty(code.max() + 1, np.int64)
                    first[code[::-1]] = np.arange(len(code))[::-1]
                    names = np.array(["", *(w.decode("utf-8", "replace") for w in words[1:])], object)
                    n = np.bincount(code)
                    for at in range(0, len(n), ROWS):
                        out = {w: names[column[first[at : at + ROWS]]] for w, column in zip(WORDS, columns)}
                        yield pd.DataFrame({"lang": lang, **out, "n": n[at : at + ROWS]})

    return windows


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to LONGEST words that occur ``least`` times or more, and the number of words, both per language.

    ``docs`` has lang and text; a null language counts as "und", a null text as empty. A-Z count as lower case. Returns
    (lang, size, phrase, f), with blanks between the words of a phrase, and (lang, n).
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    bits = spark.sparkContext.broadcast(_filter_bits(texts, least))
    schema = f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long"
    windows = texts.mapInPandas(_window_counter(lambda: bits.value), schema)

    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    size = sum((F.col("left_out") < 2**i).cast("int") for i in range(LONGEST))  # of the columns, how many count
    sums = sums.withColumn("size", size).where("left_out < " + str(2**LONGEST))
    whole = F.when(F.col("size") > 0, F.get(F.array(*WORDS), F.col("size") - 1) != "").otherwise(True)
    sums = sums.where(whole & ((F.col("f") >= least) | (F.col("size") == 0)))
    sums = stage(sums.select("lang", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "f"), f"{work}/sums")
    words = stage(sums.where("size = 0").select("lang", F.col("f").alias("n")), f"{work}/words")
    return sums.where("size > 0"), words


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, explained: int = 100) -> DataFrame:
    """Each language's ``top`` phrases of 2 to LONGEST words whose words attract each other most.

    A phrase that occurs a >= ``least`` times is cut in two at every place. With l and r occurrences of the two parts
    among n words, its score is floor(1000 * a * n / (l * r)); the lowest cut counts, then the first. A phrase is left
    out if a longer one around it occurs at least ``explained`` hundredths as often. Order: score, then a (both falling),
    then the phrase by its UTF-8 bytes.

    ``docs`` has lang and text; a null language counts as "und", a null text as empty. Repeated rows count each time.
    Returns lang, rank (from 1), phrase, a, l, r, n and score. An empty table has no phrases.
    """
    counts, totals = phrase_counts(docs, least)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    inner = phrases.where("size > 2").select(
        "lang",
        "f",
        F.expr(
            f"""explode(flatten(transform(sequence(2, size - 1), k ->
            transform(sequence(1, size - k + 1), i -> {part('i', 'k')})))) as phrase"""
        ),
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {explained} * f")

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.expr("explode(sequence(1, size - 1)) as cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr(f"{part('1', 'cut')} as head"), F.expr(f"{part('cut + 1', 'size')} as tail"))
    cuts = (
        cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
    )
    wide = "cast({} as decimal(19, 0))".format  # products of two such numbers are exact
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")
