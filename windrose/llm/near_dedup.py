"""Near-duplicate documents by b-bit MinHash.

Documents with equal sets of word shingles collapse into one class first.
Band hashes of full MinHash values bring classes together; what is kept of each
minimum are its two lowest bits, and bit counts over the packed bits estimate
the similarity, corrected for bits that agree by chance. Pairs whose estimate
comes near the threshold are settled on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.llm.chunks import batches
from windrose.llm.components import connected_components
from windrose.llm.sparing_joins import split_by_keys, without_keys
from windrose.session import new_work_dir, stage

#: Words in a shingle.
WORDS = 5
#: Documents with at least this many hundredths of their joint shingles in common are linked.
PERCENT = 75
#: Bands of ROWS minima each: a pair at the threshold misses all bands about twice in a million.
BANDS, ROWS = 48, 5
#: Bits kept of each minimum, and minima in each packed 64-bit number.
BITS, LANES = 2, 32
#: Estimates scatter by 0.034 at the threshold; pairs up to five times that below it are still settled exactly.
MARGIN = 0.17
#: Rows on the two sides of a block comparison.
ASKING, ANSWERING = 512, 8192

_random = np.random.default_rng(20_240_501)


def _odd(n: int, kind: type) -> np.ndarray:
    return _random.integers(0, np.iinfo(kind).max, n, kind) | kind(1)


_LETTERS = _odd(1 << 16, np.uint64)
_PLACES = _odd(WORDS, np.uint64)
_FLIP, _TIMES = _odd(BANDS * ROWS, np.uint32), _odd(BANDS * ROWS, np.uint32)
_IN_BAND = _odd(ROWS, np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word in lower-cased UTF-8."""
    letters = np.frombuffer(data, np.uint8)
    inside = ~_BLANK[letters]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = (letters[inside].astype(np.uint64) + np.uint64(1)) * _LETTERS[place & 0xFFFF]
    return _mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles.

    Words are runs without white space, A-Z in lower case. A text of fewer than WORDS words is one shingle; without
    words there is none.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    hashes, at = [], 0
    while at < len(data):  # very long texts in parts that end between words
        end = at + (1 << 20)
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        hashes.append(_word_hashes(data[at:end]))
        at = end
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    sums = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        sums += words[i : len(sums) + i] * _PLACES[i]
    return np.unique(_mix(sums))


def _minima(hashes: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        low = np.minimum(low, ((short[i : i + 2048, None] ^ _FLIP) * _TIMES).min(axis=0))
    return low


FEATURES = "n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def _features(texts: pd.Series) -> pd.DataFrame:
    rows = []
    band_names = np.arange(BANDS, dtype=np.uint64)
    for text in texts:
        hashes = shingles(text)
        if not len(hashes):
            rows.append((0, 0, 0, [], []))
            continue
        low = _minima(hashes)
        bands = _mix((low.reshape(BANDS, ROWS).astype(np.uint64) * _IN_BAND).sum(axis=1) + band_names)
        kept = np.zeros(-(-len(low) // LANES) * LANES, np.uint64)
        kept[: len(low)] = _mix(low.astype(np.uint64)) & np.uint64(2**BITS - 1)
        packed = (kept.reshape(-1, LANES) << (np.arange(LANES, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1)
        # Two sums over the set stand for it: 128 bits that don't depend on the order.
        sums = np.array([hashes.sum(), _mix(hashes * _PLACES[1]).sum()], np.uint64).view(np.int64)
        rows.append((len(hashes), sums[0], sums[1], bands.view(np.int64), packed.view(np.int64)))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "bits"])


def _full_sets(texts: DataFrame) -> DataFrame:
    """``texts`` with the shingle set of each text in its place; all other columns are long."""
    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, "text").mapInPandas(_shingle_sets, ", ".join([*(f"{c} long" for c in others), "set array<long>"]))


def _shingle_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start, stop in batches(frame["text"].tolist(), 1 << 21):  # sets take more room than their texts
            part = frame.iloc[start:stop]
            yield part.drop(columns="text").assign(set=[shingles(t).view(np.int64) for t in part["text"]])


def _estimate(a: str, b: str) -> Column:
    """Similarity from packed bits: the share of equal minima, less what agrees by chance."""
    unequal = F.lit(0)
    for i in range(-(-BANDS * ROWS // LANES)):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        unequal = unequal + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - unequal / (BANDS * ROWS) / (1 - 2.0**-BITS)


def near_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Groups of documents that links connect; ``docs`` has doc_id (long) and text (string).

    Two documents are linked if they share at least PERCENT hundredths of their joint shingles. A document without
    words (null, empty or blank text) is linked with none. Rows that share a doc_id are separate documents; if their
    texts are near each other they end up in one group. A null doc_id comes after all others.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id), kept (true for one row of each group, the one
    that component_id names) and row: the column that ``row`` names, or else a number given here. Name one if ``docs`` is
    a stored table whose rows are numbered; the texts are then not written again.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    number = F.col(row) if row else F.monotonically_increasing_id()
    features = F.pandas_udf(_features, FEATURES)("text").alias("f")
    read = stage(docs.select("doc_id", number.alias("row"), features, *([] if row else ["text"])), f"{work}/features")
    texts = docs.select(F.col(row).alias("row"), "text") if row else read.select("row", "text")
    rows = read.select("doc_id", "row", "f.n_shingles", "f.set_a", "f.set_b")

    # Documents with equal sets are one class, named by its first row.
    in_class = ["n_shingles", "set_a", "set_b"]
    classes = stage(rows.where("n_shingles > 0").groupBy(in_class).agg(F.min("row").alias("row")), f"{work}/classes")
    copies = rows.join(classes.withColumnRenamed("row", "first"), in_class).where("row <> first").select("row")
    copies = stage(copies.union(rows.where("n_shingles = 0").select("row")), f"{work}/copies")
    signed = without_keys(read.select("row", "f.n_shingles", "f.bands", "f.bits"), copies, "row")
    signed = stage(signed, f"{work}/signed")
    members = signed.select("row", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("row").alias("hub"), F.max("row").alias("last")).where("hub < last")
    members = stage(members.join(shared.select("band", "hub"), "band"), f"{work}/members")

    # First every class against the first one of its band, which joins up large groups at little cost ...
    spokes = members.where("row <> hub").select(F.col("hub").alias("a"), F.col("row").alias("b")).distinct()
    links = stage(_settle(texts, _plausible(signed, spokes)), f"{work}/links-0")
    joined = stage(connected_components(links), f"{work}/joined")

    # ... then, where a band still holds several groups, their closest rows, which joins up most of what belongs together,
    # and at last all that is outside the band's largest group against the whole band.
    grouped = members.join(joined, members.row == joined.node, "left").select(
        "band", "row", F.coalesce("component", "row").alias("part")
    )
    tasks = stage(_open_tasks(signed, stage(grouped, f"{work}/grouped")), f"{work}/tasks")
    closest = stage(_closest_links(texts, tasks), f"{work}/closest-links")
    merged = connected_components(closest)
    tasks = tasks.join(merged, tasks.part == merged.node, "left").withColumn("part", F.coalesce("component", "part"))
    rest = _outside_links(texts, signed, tasks.drop("node", "component"))
    found = connected_components(closest.union(rest))
    named = classes.join(joined, classes.row == joined.node, "left").select(
        *in_class, F.coalesce("component", "row").alias("inner")
    )
    named = named.join(found, named.inner == found.node, "left").select(
        *in_class, F.coalesce("component", "inner").alias("part")
    )
    # Rows without words are groups of their own.
    named = rows.join(named, in_class, "left").withColumn("part", F.coalesce("part", "row"))
    named = stage(named.select("doc_id", "row", "n_shingles", "part"), f"{work}/named")
    first = named.groupBy("part").agg(
        F.min("doc_id").alias("component_id"), F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("stays")
    )
    return named.join(first, "part").select(
        "doc_id", "n_shingles", "component_id", (F.col("row") == F.col("stays")).alias("kept"), "row"
    )


def _open_tasks(signed: DataFrame, grouped: DataFrame) -> DataFrame:
    """Blocks to compare in all bands that hold several parts; ``grouped`` has band, row and part.

    What is outside a band's largest part asks, and all rows of the band answer.
    """
    parts = grouped.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("band").agg(F.max_by("part", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("n_main"))
    # Of two rows in a band, the first one has met the other already.
    sizes = sizes.where("n > 2 and n > n_main").select("band", "main")
    rows = stage(grouped.join(sizes, "band"), new_work_dir(signed.sparkSession, "open-bands"))
    rows = rows.select(F.col("band").alias("group"), "row", "part", (F.col("part") == F.col("main")).alias("main"))
    asking = rows.where("not main").withColumn("asks", F.lit(True))
    return _dealt(asking.union(rows.withColumn("asks", F.lit(False)))).join(signed.select("row", "n_shingles", "bits"), "row")


def _dealt(rows: DataFrame) -> DataFrame:
    """Tasks in which each asking row of a group meets each answering one; ``rows`` has group, row, part, main and asks."""
    sizes = rows.groupBy("group").agg(
        F.ceil(F.count_if("asks") / ASKING).cast("int").alias("asking"),
        F.ceil(F.count_if(~F.col("asks")) / ANSWERING).cast("int").alias("answering"),
    )

    def of_side(asks: str, answers: str) -> Column:
        return F.when(F.col("asks"), F.col(asks)).otherwise(F.col(answers))

    rows = rows.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("row"), of_side("asking", "answering")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), of_side("answering", "asking") - 1)))
    task = F.xxhash64("group", of_side("own", "other"), of_side("other", "own")).alias("task")
    return rows.select(task, "asks", "row", "part", "main")


def _compared(tasks: DataFrame, how: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    return tasks.repartition("task").sortWithinPartitions("task", F.desc("asks")).mapInPandas(how, columns)


def _closest_links(texts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Parts (a, b) that a link connects between their rows with the most equal bits in a task."""
    columns = "part_a long, part_b long, a long, b long, n_a long, n_b long"
    pairs = stage(_compared(tasks, _find_closest, columns).distinct(), new_work_dir(texts.sparkSession, "closest-pairs"))
    linked = _settle(texts, pairs.select("a", "b", "n_a", "n_b"))
    return pairs.join(linked, ["a", "b"]).select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))


def _outside_links(texts: DataFrame, signed: DataFrame, tasks: DataFrame) -> DataFrame:
    """All parts (a, b) that links connect within a task, but for those that only their closest rows could connect.

    The packed bits alone rule out most rows of most tasks. What is left is dealt anew by part, as two rows may share many
    bands, and only then do full sets travel.
    """
    spark = texts.sparkSession
    likely = _compared(tasks, _find_likely, "group long, asks boolean, row long, part long").distinct()
    likely = stage(likely.withColumn("main", F.lit(True)), new_work_dir(spark, "likely-rows"))
    sets = _full_sets(split_by_keys(texts, likely, "row")[0])
    sets = stage(sets.join(signed.select("row", "n_shingles", "bits"), "row"), new_work_dir(spark, "likely-sets"))
    return _compared(_dealt(likely).join(sets, "row"), _find_links, "a long, b long")


def _by_task(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame, pd.DataFrame]]:
    """The asking rows of each task beside its answering rows, batch by batch; those that ask come first."""
    task, asking = None, []
    for batch in frames:
        tasks, asks = batch["task"].to_numpy(), batch["asks"].to_numpy(bool)
        edges = np.flatnonzero((tasks[1:] != tasks[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            if start == stop:
                continue
            if tasks[start] != task:
                task, asking = tasks[start], []
            if asks[start]:
                asking.append(batch.iloc[start:stop])
            elif asking:  # a block may have got no row that asks
                asking = [pd.concat(asking)] if len(asking) > 1 else asking
                yield task, asking[0], batch.iloc[start:stop]


def _find_closest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each two parts of a task that may be linked, their rows with the fewest unequal bits."""
    for _, asking, answering in _by_task(frames):
        asking, answering, starts = _by_part(asking, answering)
        likely, unequal = _likely(asking, answering)
        # Bits and both places in one number, so that the least one names the rows.
        places = np.arange(len(asking))[:, None] << 20 | np.arange(len(answering))
        best = np.where(likely, unequal << 40 | places, np.iinfo(np.int64).max)
        best = np.minimum.reduceat(np.minimum.reduceat(best, starts[1], axis=1), starts[0], axis=0)
        best = best[best < np.iinfo(np.int64).max]
        ours, theirs = asking.iloc[best >> 20 & 0xFFFFF], answering.iloc[best & 0xFFFFF]
        columns = {f"{to}{end}": side[c].to_numpy() for end, side in (("a", ours), ("b", theirs)) for to, c in SIDES}
        yield pd.DataFrame(columns)


#: How the columns of a row are named in a pair, before the letter of its side.
SIDES = (("part_", "part"), ("", "row"), ("n_", "n_shingles"))


def _find_likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that may be linked and aren't the only such ones of their two parts, grouped by the part that answers."""
    for _, asking, answering in _by_task(frames):
        asking, answering, starts = _by_part(asking, answering)
        likely, _ = _likely(asking, answering)
        by_part = np.add.reduceat(likely, starts[1], axis=1, dtype=np.int64)
        several = np.repeat(np.add.reduceat(by_part, starts[0], axis=0) > 1, np.diff(starts[0], append=len(asking)), axis=0)
        answers = (likely & np.repeat(several, np.diff(starts[1], append=len(answering)), axis=1)).any(axis=0)
        row, part = np.nonzero(several & (by_part > 0))
        asking, answering = asking.iloc[row].assign(group=answering["part"].to_numpy()[starts[1][part]]), answering[answers]
        yield pd.concat([asking, answering.assign(group=answering["part"])])[["group", "asks", "row", "part"]]


def _by_part(*sides: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, list[np.ndarray]]:
    """Both sides in the order of their parts, and where each part begins."""
    asking, answering = (side.sort_values("part", kind="stable") for side in sides)
    return asking, answering, [np.flatnonzero(np.diff(side["part"].to_numpy(), prepend=-1)) for side in (asking, answering)]


def _find_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parts that links connect between asking and answering rows of each task."""
    for _, asking, answering in _by_task(frames):
        yield pd.DataFrame(_links(asking, answering), columns=["a", "b"], dtype=np.int64)


def _likely(asking: pd.DataFrame, answering: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each asking and answering row, whether bits and sizes allow a link between their different parts, and unequal minima."""
    parts, rows, sizes = ([side[c].to_numpy() for side in (asking, answering)] for c in ("part", "row", "n_shingles"))
    bits = [np.stack(side["bits"].tolist()).view(np.uint64) for side in (asking, answering)]
    unequal = np.zeros((len(asking), len(answering)), np.int64)
    for x, y in zip(bits[0].T, bits[1].T):
        differ = np.bitwise_xor.outer(x, y)
        unequal += np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555))
    likely = 1 - unequal / (BANDS * ROWS) / (1 - 2.0**-BITS) >= PERCENT / 100 - MARGIN
    likely &= (parts[0][:, None] != parts[1]) & (answering["main"].to_numpy(bool) | (rows[0][:, None] < rows[1]))
    return likely & (100 * np.minimum.outer(*sizes) >= PERCENT * np.maximum.outer(*sizes)), unequal


def _links(asking: pd.DataFrame, answering: pd.DataFrame) -> list[tuple[int, int]]:
    """For each asking row, its part beside each other part that holds an answering row linked to it."""
    likely, _ = _likely(asking, answering)
    parts = [side["part"].to_numpy() for side in (asking, answering)]
    ours, theirs = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
    if not len(ours):
        return []
    # The answering sets as places in the list of all asked shingles; the rest is in no intersection.
    asked = [asking["set"].iat[i] for i in ours]
    known = np.unique(np.concatenate(asked))
    sizes = answering["n_shingles"].to_numpy()[theirs]
    answers = np.concatenate([answering["set"].iat[j] for j in theirs])
    place = np.minimum(np.searchsorted(known, answers), len(known) - 1)
    shared = known[place] == answers
    place, owner = place[shared], np.repeat(np.arange(len(theirs)), sizes)[shared]
    found = []
    for i, own in zip(ours, asked):
        mark = np.zeros(len(known), bool)
        mark[np.searchsorted(known, own)] = True
        common = np.bincount(owner[mark[place]], minlength=len(theirs))
        linked = likely[i, theirs] & (100 * common >= PERCENT * (len(own) + sizes - common))
        found += [(int(parts[0][i]), int(part)) for part in np.unique(parts[1][theirs[linked]])]
    return found


def _plausible(signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose set sizes and estimated similarity allow a link."""
    def side(x: str) -> DataFrame:
        return signed.select(F.col("row").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))

    return (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
        .where(_estimate("bits_a", "bits_b") >= PERCENT / 100 - MARGIN)
        .select("a", "b", "n_a", "n_b")
    )


def _settle(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (a, b) that the full shingle sets link."""
    spark = texts.sparkSession
    pairs = stage(pairs, new_work_dir(spark, "settled-pairs"))

    def texts_of(side: str) -> DataFrame:
        return split_by_keys(texts.withColumnRenamed("row", side), pairs, side)[0]

    # Texts take less room than their sets, so they travel to the pairs.
    both = _full_sets(pairs.join(texts_of("b"), "b")).withColumnRenamed("set", "set_b")
    both = both.join(_full_sets(texts_of("a")).withColumnRenamed("set", "set_a"), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")
