"""Lines that repeat across documents, word by word or nearly so."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices, unused, utf8
from ridelens.llm.simhash import components
from ridelens.session import checkpointed as saved

#: Words are counted in this many buckets, and candidates marked in as many bits, whatever the size of the corpus.
COUNT_BITS, MARK_BITS = 16, 22
#: Bytes of text, or a few more, that are worked on at once.
CHUNK = 1 << 18
#: Lines that share a token and are compared in one group; more are dealt out as pairs of parts.
GROUP = 1000


_WHITE = re.compile(rb"[\x20\x09-\x0D]")


# Words and lines of many texts at once


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(2 * CHUNK, base, dtype=np.uint64)])


_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone
_POWER, _UNDONE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte.
_BYTE = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(_BASE)
    return x ^ x >> np.uint64(32)


def _hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of ``values``, the same wherever the range stands."""
    if len(values) < len(_POWER):
        power, undone = _POWER, _UNDONE
    else:
        power, undone = (np.cumprod(np.r_[np.uint64(1), np.full(len(values), p[1])]) for p in (_POWER, _UNDONE))
    sums = np.r_[np.uint64(0), np.cumsum(values * power[: len(values)])]
    return _spread((sums[end] - sums[first]) * undone[first])


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``text``, and the number of its line."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = np.r_[True, _SPACE[data], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    line = np.cumsum(data == 10, dtype=np.int32)
    return _hashes(_BYTE[data], edges[::2], edges[1::2]), line[edges[::2]]


def words_of_all(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As ``words_of``, of the texts one after the other in lower case; long ones are read in pieces."""
    joined, parts, ahead, at = b"\n".join(texts).lower(), [(np.empty(0, np.uint64), np.empty(0, np.int32))], 0, 0
    while at < len(joined):
        cut = _WHITE.search(joined, at + 2 * CHUNK - 1)
        piece = joined[at : cut.start() if cut else None]
        word, line = words_of(piece)
        parts.append((word, line + ahead))
        ahead, at = ahead + piece.count(b"\n"), at + len(piece)
    return tuple(map(np.concatenate, zip(*parts)))


class Lines:
    """The lines of some texts, but for those without words.

    ``row`` and ``number`` tell the text and the place of each, ``key`` is a hash
    of its words.  Only ``long`` lines, of at least ``shingle`` words, have sets of
    tokens; shorter ones are similar only if they are equal, which ``key`` tells.
    """

    def __init__(self, texts: list[bytes], first_row: int, shingle: int) -> None:
        word, line = words_of_all(texts)
        first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]]) if len(line) else np.empty(0, np.int64)
        end = np.r_[first[1:], len(line)][: len(first)]
        self.word, self.shingle, self.first, self.end, self.long = word, shingle, first, end, end - first >= shingle
        count = np.array([t.count(b"\n") + 1 for t in texts])
        text = np.repeat(np.arange(len(texts)), count)[line[self.first]]
        self.row, self.number = text + first_row, line[self.first] - (np.cumsum(count) - count)[text]
        self.key = _hashes(word, self.first, self.end).view(np.int64)

    def sets(self, chosen: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets of tokens of the chosen long lines: where each starts, with the end of the last, and all tokens.

        Tokens are hashes of all runs of ``shingle`` words.  Their top bits tell
        how common the rarest word is, so tokens in ascending order are in
        order of rarity, the same in every line.
        """
        runs = (self.end - self.first)[chosen] - self.shingle + 1
        if not len(runs):
            return np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.int64)
        line = np.repeat(np.arange(len(runs)), runs)
        start = np.arange(len(line)) + np.repeat(self.first[chosen] - np.cumsum(runs) + runs, runs)
        rare = common[self.word >> np.uint64(64 - COUNT_BITS)]
        token, rarest = np.zeros(len(line), dtype=np.uint64), rare[start]
        for i in range(self.shingle):
            token = token * np.uint64(_BASE) + self.word[start + i]
            rarest = np.minimum(rarest, rare[start + i])
        token = rarest.astype(np.uint64) << np.uint64(56) | _spread(token) >> np.uint64(8)
        order = np.argsort(token)
        order = order[np.argsort(line[order].astype(np.uint16 if len(runs) < 1 << 16 else np.int64), kind="stable")]
        line, token = line[order], token[order]
        new = np.r_[True, (line[1:] != line[:-1]) | (token[1:] != token[:-1])]
        return np.r_[0, np.cumsum(np.bincount(line[new]))], token[new].view(np.int64)


def some_texts(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts, a few at a time, with the number of the first."""
    low = size = 0
    for row, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or row == len(texts) - 1:
            yield low, texts[low : row + 1]
            low, size = row + 1, 0


def lines_of(texts: list[bytes], shingle: int) -> Iterator[Lines]:
    """The lines of the texts, a few texts at a time."""
    return (Lines(some, low, shingle) for low, some in some_texts(texts))


def unseen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which keys occur for the first time; ``seen`` holds those before, and starts anew when it has grown large."""
    if len(seen) > 1 << 20:
        seen.clear()
    return np.array([key not in seen and not seen.add(key) for key in keys.tolist()], dtype=bool)


def prefix_length(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many of a set's rarest tokens suffice for any similar set to share one of them."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


# Steps, each over all texts or what the step before left


def word_rarity(texts: DataFrame) -> np.ndarray:
    """How common words are, from 0 to 127, for each of a fixed number of buckets of words."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for part in slices(parts):
            for _, texts in some_texts(utf8(part.column(0))):
                counts += np.bincount((words_of_all(texts)[0] >> np.uint64(64 - COUNT_BITS)).view(np.int64), minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    counts = np.zeros(1 << COUNT_BITS)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return np.minimum(4 * np.log2(1 + counts), 127).astype(np.uint8)


def line_prefixes(texts: DataFrame, shingle: int, similarity: float, common: np.ndarray) -> DataFrame:
    """(id, row, number, key, size, prefix) of every line; and for each text a row without key whose number counts its lines.

    Short lines, and those that a task has seen before, have no prefix.
    """

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, seen = ["id", "row", "number", "key", "size", "prefix"], set()
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
        for part in slices(parts):
            texts = utf8(part.column(0))
            total = pa.array([t.count(b"\n") + bool(t) for t in texts], kinds[0])
            none = [pa.nulls(len(texts), kind) for kind in kinds[1:]]
            yield pa.RecordBatch.from_arrays([part.column(2), part.column(1), total, *none], names)
            for lines in lines_of(texts, shingle):
                new = lines.long.copy()
                new[new] = unseen(lines.key[new], seen)
                ends, token = lines.sets(new, common)
                size = np.diff(ends)
                taken = prefix_length(size, similarity)
                to = np.r_[0, np.cumsum(taken)]
                at = np.arange(to[-1]) + np.repeat(ends[:-1] - to[:-1], taken)
                prefix = pa.ListArray.from_arrays(pa.array(to, pa.int32()), pa.array(token[at]))
                for chosen, more in ((new, [pa.array(size, kinds[2]), prefix]), (~new, [pa.nulls(int((~new).sum()), k) for k in kinds[2:]])):
                    whose = [part.column(c).take(pa.array(lines.row[chosen])) for c in (2, 1)]
                    place = [pa.array(lines.number[chosen], kinds[0]), pa.array(lines.key[chosen])]
                    yield pa.RecordBatch.from_arrays([*whose, *place, *more], names)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("text", "row", "id").mapInArrow(
        scan, f"id {kind}, row long, number int, key long, size int, prefix array<long>"
    )


def shared_tokens(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, token) where a line's prefix shares the token with that of another line of similar size.

    The lines with a token are put in order of size.  Those that could reach the
    similarity, by their sizes and by what is left of them from the token on, are
    found among the next 31; in larger groups, and where a token may go on in
    another batch or task, all lines count.
    """

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if not part.num_rows:
                continue
            token = part.column(0).to_numpy()
            same = token[1:] == token[:-1]
            several = np.r_[True, same] | np.r_[same, True]  # most tokens belong to one line only
            token, size, key, place = (part.column(i).to_numpy()[several] for i in range(4))
            order = np.lexsort((key, size, token))
            token, size, key, place = token[order], size[order], key[order], place[order]
            other = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (key[1:] != key[:-1])])  # without copies
            token, size, key, left = token[other], size[other], key[other], (size - place)[other]
            shared = (token == token[0]) | (token == token[-1])
            at = np.arange(len(token))
            for lag in range(1, 33):
                at = at[at + lag < len(token)]
                at = at[token[at] == token[at + lag]]
                near = size[at] >= similarity * size[at + lag] - 1e-9
                if lag < 32:
                    near &= np.minimum(left[at], left[at + lag]) >= _least_common(size[at], size[at + lag], similarity)
                shared[at[near]] = shared[at[near] + lag] = True
            for lag in range(1, 32):  # all that lies between the ends of a long group
                shared[at + lag] = True
            yield pa.RecordBatch.from_arrays([pa.array(key[shared]), pa.array(token[shared])], ["key", "token"])

    entries = lines.select(F.posexplode("prefix").alias("place", "token"), "size", "key").select("token", "size", "key", "place")
    # A common token may be spread over several tasks; within a task, order by one number is the cheapest.
    dealt = entries.repartitionByRange("token", "key").sortWithinPartitions("token")
    return dealt.mapInArrow(scan, "key long, token long").distinct()


def distinct_groups(shared: DataFrame) -> DataFrame:
    """(key, token, n) for one token of those that the same ``n`` lines share, the rarest; tokens of one line are left out.

    Near copies have most tokens in common, but have to meet only once.  Their
    rarest common token is never the one left out, as none before it is common.
    """
    members = shared.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("all"), F.min("key").alias("low"), F.max("key").alias("high")
    )
    rarest = members.where("n > 1").groupBy("n", "all", "low", "high").agg(F.min("token").alias("token"))
    return shared.join(rarest.select("token", "n"), "token").select("key", "token", "n")


def _least_common(x: np.ndarray, y: np.ndarray, similarity: float) -> np.ndarray:
    """How many tokens sets of sizes ``x`` and ``y`` have in common at least if they are similar."""
    return similarity / (1 + similarity) * (x + y) - 1e-9


def marked(keys: DataFrame) -> np.ndarray:
    """A bit for each of a fixed number of buckets of keys: whether ``keys`` has any.

    The bits arrive in bitmaps of 4 KB each, not as rows, of which there may be millions.
    """
    bits = np.zeros((1 << MARK_BITS >> 15, 1 << 15), dtype=bool)
    bucket = F.col("key").bitwiseAND((1 << MARK_BITS) - 1) + 1  # Spark's bitmaps count from 1
    maps = keys.groupBy(F.bitmap_bucket_number(bucket).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bucket)).alias("bits"))
    for row in maps.collect():
        bits[row["map"] - 1] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    return bits.ravel()


def token_sets(texts: DataFrame, shingle: int, common: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """(key, tokens) of the lines whose key is marked in ``wanted``, about once for each task that has the line."""

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(parts):
            for lines in lines_of(utf8(part.column(0)), shingle):
                chosen = np.flatnonzero(lines.long & wanted[lines.key & ((1 << MARK_BITS) - 1)])
                chosen = chosen[unseen(lines.key[chosen], seen)]
                ends, token = lines.sets(chosen, common)
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token))
                yield pa.RecordBatch.from_arrays([pa.array(lines.key[chosen]), tokens], ["key", "tokens"])

    return texts.select("text").mapInArrow(scan, "key long, tokens array<long>")


def similar_sets(
    keys: np.ndarray, order: np.ndarray, part: np.ndarray, sets: list[np.ndarray], shared: int, similarity: float
) -> Iterator[tuple[int, int, int, bool]]:
    """What sets that all hold the token ``shared`` have to do with each other.

    Yields, for each set with similar ones: its key, the least key of those it is
    connected with, its number of links, and whether a similar set comes before it in ``order``.
    A pair counts where it meets first: at its rarest common token, and in groups dealt
    out in parts, where ``part`` isn't negative, only if its parts differ.
    """
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:  # most groups are pairs, which need no matrices
        both = set(sets[0].tolist()) & set(sets[1].tolist())
        if len(both) >= _least_common(*size, similarity):
            first = int(min(both) == shared and (part[0] < 0 or part[0] != part[1]))
            for x, y in ((0, 1), (1, 0)):
                yield int(keys[x]), int(min(keys)), first, bool(order[y] < order[x])
        return
    row, (token, column) = np.repeat(np.arange(len(sets)), size), np.unique(np.concatenate(sets), return_inverse=True)
    several = np.bincount(column) > 1
    common, before = (np.zeros((len(sets), len(sets)), dtype=np.float32) for _ in range(2))
    for total, chosen in ((common, several), (before, several & (token < shared))):
        number = np.cumsum(chosen) - 1
        kept = chosen[column]
        rows, columns = row[kept], number[column[kept]]
        turn = np.argsort(columns, kind="stable")
        rows, columns = rows[turn], columns[turn]
        for low in range(0, int(chosen.sum()), 4096):
            some = slice(*np.searchsorted(columns, (low, low + 4096)))
            holds = np.zeros((len(sets), 4096), dtype=np.float32)
            holds[rows[some], columns[some] - low] = 1
            total += holds @ holds.T
    similar = common >= _least_common(size[:, None], size[None], similarity)
    np.fill_diagonal(similar, False)
    root, changed = keys.copy(), True
    while changed:
        nearest = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(1))
        changed = (nearest != root).any()
        root = nearest
    counted = similar & (before == 0) & ((part < 0) | (part[:, None] != part))
    links, earlier = counted.sum(1), (similar & (order[None] < order[:, None])).any(1)
    for x in np.flatnonzero(similar.any(1)).tolist():
        yield int(keys[x]), int(root[x]), int(links[x]), bool(earlier[x])


def similar_lines(sets: DataFrame, shared: DataFrame, order: DataFrame, similarity: float) -> DataFrame:
    """(key, other, links, earlier) from comparing the candidates in ``shared`` in full; see ``similar_sets``.

    ``order`` tells which of two keys comes first in the corpus.
    """
    parts = F.ceil(F.col("n") / GROUP)
    own = F.pmod(F.xxhash64("key"), parts)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: F.least(i, own) * parts + F.greatest(i, own))
    dealt = shared.select("key", "token", own.alias("own"), parts.alias("parts"), F.explode(cells).alias("cell"))
    # In the cell of one part alone, all pairs count.
    part = F.when(F.col("cell") != F.col("own") * (F.col("parts") + 1), F.col("own")).otherwise(-1).alias("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members, sets, found = None, [], [], []

        def finish() -> None:
            if len(members) > 1:
                found.extend(similar_sets(*np.array(members, dtype=np.int64).T, sets, group[0], similarity))

        def report() -> pa.RecordBatch:
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.bool_()))]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["key", "other", "links", "earlier"])

        for batch in batches:
            tokens, ends = batch.column(5).flatten().to_numpy(), np.r_[0, np.cumsum(batch.column(5).value_lengths().to_numpy())]
            for i, (token, cell, *member) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(5)))):
                if group != (token, cell):
                    finish()
                    if len(found) > 10000:
                        yield report()
                    group, members, sets = (token, cell), [], []
                members.append(member)
                sets.append(tokens[ends[i] : ends[i + 1]])
        finish()
        yield report()

    once = sets.groupBy("key").agg(F.first("tokens").alias("tokens")).join(order, "key")
    return (
        dealt.join(once, "key")
        .select("token", "cell", "key", "order", part, "tokens")
        .repartition("token", "cell")
        .sortWithinPartitions("token", "cell")
        .mapInArrow(compare, "key long, other long, links long, earlier boolean")
    )


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))


def _find(rows: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Per row: its id, number of lines, links, and ``repeated``, an array of (line, class)."""
    common = word_rarity(rows)
    found = saved(line_prefixes(rows, shingle, similarity, common))
    lines = found.where("key is not null")
    shared = saved(distinct_groups(saved(shared_tokens(lines, similarity))))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "number")
    firsts = lines.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    candidates = firsts.join(shared.select("key").distinct(), "key", "left_semi").select("key", "first")
    order = saved(candidates.repartitionByRange("first").sortWithinPartitions("first").select("key", F.monotonically_increasing_id().alias("order")))
    compared = saved(similar_lines(token_sets(rows, shingle, common, marked(shared)), shared, order, similarity))
    near = compared.groupBy("key").agg(F.sum("links").alias("links"), F.max("earlier").alias("earlier"))
    roots = components(compared.where("key <> other").select(F.col("key").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "key")
    several = saved(
        firsts.join(near, "key", "left")
        .join(roots, "key", "left")
        .where("n > 1 or links is not null")
        .select("key", F.coalesce("root", "key").alias("class"), "first.row", "first.number", F.coalesce("links", F.lit(0)).alias("links"), "earlier")
        .toDF("key", "class", "first_row", "first_number", "links", "earlier")
    )
    again = (F.col("row") != F.col("first_row")) | (F.col("number") != F.col("first_number")) | F.coalesce("earlier", F.lit(False))
    marks = lines.join(several, "key").select(
        "row", "id", F.lit(0).alias("n_lines"), "links", F.when(again, F.struct(F.col("number").alias("line"), "class")).alias("repeated")
    )
    texts = found.where("key is null").select(
        "row", "id", F.col("number").alias("n_lines"), F.lit(0).cast("long").alias("links"), F.lit(None).alias("repeated")
    )
    return texts.union(marks).groupBy("row", "id").agg(
        F.max("n_lines").alias("n_lines"), F.sum("links").alias("n_links"), F.array_sort(F.collect_list("repeated")).alias("repeated")
    )


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Find the lines of each document that an earlier one repeats.

    Returns one row per input row: the id, ``n_lines``, ``n_repeated``, ``repeated`` (the numbers of
    these lines, from 0), ``classes`` (which class each belongs to), and ``n_links``: how many
    different lines of the corpus its lines are similar to.

    A line's tokens are its runs of ``shingle`` words, A-Z in lower case.  A line
    with fewer words, such as a menu entry, has all of them as its only token, so
    only equal lines repeat it.  Lines without words never count as repeated.
    Lines are similar if the Jaccard similarity of their token sets is at least
    ``similarity``.  A line is repeated if an earlier one equals it or is similar to it:
    earlier by id, then by place.  Lines that are similar through others form a class.

    The join is exact.  Equal lines are joined first.  Of the others only those
    are compared that share one of their rarest tokens with a line of similar
    length.  How rare tokens are is counted over the whole corpus.

    A null text has no lines.  Rows that repeat an id are documents of their
    own; those without an id come last.  Other columns are ignored.
    """
    return _find(_numbered(docs, id_col, text_col), shingle, similarity).select(
        F.col("id").alias(id_col),
        "n_lines",
        F.size("repeated").alias("n_repeated"),
        F.col("repeated.line").alias("repeated"),
        F.col("repeated.class").alias("classes"),
        "n_links",
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8, report: bool = False
) -> DataFrame:
    """``docs`` without the lines that an earlier one repeats, all other columns unchanged; see ``repeated_lines``.

    With ``report``, returns the id and the remaining text with the columns of ``repeated_lines``.

    Rows are known by their place, so ``docs`` has to give the same rows in the same
    partitions whenever it is read, as stored tables do.
    """
    row, found_row, found = unused(docs, "row", "found_row", "found")
    lines = _find(_numbered(docs, id_col, text_col), shingle, similarity).select(
        F.col("row").alias(found_row), F.struct("n_lines", "n_links", "repeated").alias(found)
    )
    lines = lines if report else lines.where(F.size(f"{found}.repeated") > 0)
    numbers = F.col(found)["repeated"]["line"]
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(F.size(numbers) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    left = docs.withColumn(row, F.monotonically_increasing_id()).join(lines, F.col(row) == F.col(found_row), "left").withColumn(text_col, text)
    if not report:
        return left.select(*docs.columns)
    more = [f"{found}.n_lines", F.size(numbers).alias("n_repeated"), numbers.alias("repeated"), F.col(found)["repeated"]["class"].alias("classes")]
    return left.select(id_col, text_col, *more, f"{found}.n_links")
