"""Encode texts with a merge-type piece model, leaving out some merges by a keyed hash, and decode them.

Without dropout a word always splits into the same pieces.  Here each merge
taken from the agenda is skipped at the dropout rate.  What is skipped follows
from a hash of the seed, the document, its repeat and the place of the word, so
a word splits in other ways wherever it occurs, and the same seed gives the
same pieces on every run and machine.

The hash says how many merges are done before the next one is skipped.  Many
words are merged side by side as columns of an array, each round doing the next
merge of every word, so nothing has to be remembered about words met before.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from heapq import heapify, heappop, heappush
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.common import kept_between_tasks, map_rows

SPACE = "▁"  # how pieces write a space
# No piece goes on after a word or across a line break, so these parts are encoded one by one.
PARTS = re.compile(" *[^ \n]+| +|\n")
NEVER = inf  # what merging two symbols costs that make no piece
LONGEST = 32  # characters; longer parts are merged one by one
NO_RANK = 1 << 30  # beyond the rank of any merge


class PieceModel:
    """Pieces, scores and byte pieces of a merge-type model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                         or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace(SPACE, " "): i for i in normal}
        self.costs = {p: -model.get_score(i) for p, i in pieces.items()}
        self.codes = {p: i.to_bytes(4, "little") for p, i in pieces.items()}
        if any(re.search("[^ ] |.\n|\n.", p) for p in pieces):
            raise ValueError("the model has pieces that reach beyond a word")
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        text = {i: p.encode() for p, i in pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text = pa.array([text.get(i) for i in ids], pa.binary())
        self._tabulate(pieces, len(ids))

    def _tabulate(self, pieces: dict[str, int], size: int) -> None:
        """Number the symbols and tabulate which two of them make a piece.

        A piece has its id as number, and any other character comes after all
        ids.  What symbol a makes with b stands at ``base[a] + b`` if a is the
        ``owner`` of that place; the bases are chosen so that no two pairs meet.
        """
        self.size, self.end = size, size + 0x110000
        self.symbols = np.arange(size, self.end, dtype="i4")
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        number = lambda s: pieces.get(s, size + ord(s) if len(s) == 1 else None)
        pairs: dict[int, dict[int, int]] = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                a, b = number(piece[:k]), number(piece[k:])
                if a is not None and b is not None:
                    pairs.setdefault(a, {})[b] = i
        taken, draw = set(), np.random.default_rng(1)
        room = 4 * sum(map(len, pairs.values())) + 1
        self.base = np.zeros(self.end + 1, "i4")
        for a, made in sorted(pairs.items(), key=lambda x: -len(x[1])):
            base = 0
            while not taken.isdisjoint(places := [base + b for b in made]):
                base = int(draw.integers(room))
            taken.update(places)
            self.base[a] = base
        length = max(taken, default=0) + 2  # the last place belongs to no pair
        self.owner, self.made = np.full(length, -1, "i4"), np.zeros(length, "i4")
        for a, made in pairs.items():
            places = self.base[a] + np.fromiter(made, "i8", len(made))
            self.owner[places], self.made[places] = a, list(made.values())
        order = {cost: rank for rank, cost in enumerate(sorted(set(self.costs.values())))}
        ranks = np.zeros(size, "i4")
        ranks[list(pieces.values())] = [order[self.costs[p]] for p in pieces]
        self.rank = ranks[self.made] * LONGEST

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The order in which pairs of symbols merge, in steps of LONGEST; at least NO_RANK if they make no piece."""
        places = self.base.take(a) + b
        return np.where(self.owner.take(places, mode="clip") == a, self.rank.take(places, mode="clip"), NO_RANK + LONGEST)

    def encode_part(self, part: str, skipped: Collection[int] = (), places: bytearray | None = None) -> tuple[bytes, int]:
        """Merge neighbours by score, the leftmost first among equals, but for the merges whose numbers are ``skipped``.

        Returns the piece ids, four bytes each, and how many merges came up.
        Of a part of at most LONGEST characters, ``places`` may say where the
        first merges are, none of them skipped; those that follow are added to it.
        """
        if len(part) <= LONGEST:
            symbols, tried = self._merge_short(part, skipped, bytearray() if places is None else places)
        else:
            symbols, tried = self._merge_long(part, skipped)
        return b"".join([self.codes.get(s) or self._spelled(s) for s in symbols]), tried

    def _spelled(self, symbol: str) -> bytes:
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in symbol.encode("utf-8", "replace"))

    def _merge_short(self, part: str, skipped: Collection[int], places: bytearray) -> tuple[list[str], int]:
        """Looks through all pairs for the next merge, which is faster than a heap for a few characters."""
        cost, symbols, tried = self.costs.get, list(part), len(places)
        for i in places:
            symbols[i] += symbols.pop(i + 1)
        agenda = [cost(pair, NEVER) for pair in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            tried += 1
            if tried - 1 in skipped:
                agenda[i] = NEVER
                continue
            places.append(i)
            merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(merged + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + merged, NEVER)
        return symbols, tried

    def _merge_long(self, part: str, skipped: Collection[int]) -> tuple[list[str], int]:
        """Keeps the agenda in a heap, so the time hardly grows faster than the part."""
        costs, tried = self.costs, 0
        symbols: list[str | None] = list(part)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(add, part, part[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, i, merged = heappop(agenda)
            j = after[i] if symbols[i] is not None else len(symbols)
            if j >= len(symbols) or symbols[i] + symbols[j] != merged:
                continue
            tried += 1
            if tried - 1 in skipped:
                continue
            symbols[i], symbols[j] = merged, None
            k = after[i] = after[j]
            if k < len(symbols):
                before[k] = i
                if (pair := merged + symbols[k]) in costs:
                    heappush(agenda, (costs[pair], i, pair))
            h = before[i]
            if h >= 0 and (pair := symbols[h] + merged) in costs:
                heappush(agenda, (costs[pair], h, pair))
        return [s for s in symbols if s is not None], tried

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that were encoded: the pieces joined, without the space put before the text; null gives an empty one."""
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()], dtype="i4")
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.text.take(ids.flatten())), b"")
        return [text.decode("utf-8", "replace")[1:] for text in joined.to_pylist()]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Mixes the bits of 64-bit numbers so that they look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Splitter:
    """Splits parts of texts into pieces, ``most`` parts at a time."""

    def __init__(self, model: PieceModel, dropout: float, most: int = 8192):
        self.model, self.dropout, self.most = model, dropout, most

    def _done(self, keys: np.ndarray, draw: int | np.ndarray) -> np.ndarray:
        """How many merges are done before the next skipped one."""
        if not self.dropout:
            return np.full(len(keys), 1 << 40)
        x = _mixed(keys + np.asarray(draw, "u8") * np.uint64(0xD1342543DE82EF95))
        with np.errstate(divide="ignore"):
            return np.floor(np.log(((x >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / np.log1p(-self.dropout)).astype("i8")

    def _merge(self, symbols: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the symbols of each column; yields columns that are done, with their numbers.

        The last row is an end mark.  The agenda holds the rank of each symbol's
        merge with the next one, plus its row, so the least is the next merge.
        """
        model, rows = self.model, np.arange(len(symbols) - 1, dtype="i4")[:, None]
        agenda = np.full_like(symbols, NO_RANK + LONGEST)
        agenda[:-1] = model.ranks(symbols[:-1], symbols[1:]) + rows
        columns, left, draws = np.arange(len(keys)), self._done(keys, 0), np.zeros(len(keys), "u8")
        while len(columns):
            best = agenda.min(axis=0)
            going = best < NO_RANK
            if not going.all():
                yield columns[~going], symbols[:, ~going]
                going = np.flatnonzero(going)
                symbols, agenda = symbols.take(going, axis=1), agenda.take(going, axis=1)
                columns, left, draws, best = columns[going], left[going], draws[going], best[going]
            n, row = len(columns), best % LONGEST
            at = row.astype("i8") * n + np.arange(n)
            flat, ranks = symbols.reshape(-1), agenda.reshape(-1)
            skipped = left == 0
            left -= 1
            merged = model.made.take(model.base.take(flat.take(at)) + flat.take(at + n))
            # Below a merge all symbols move up by a row.
            below = rows > np.where(skipped, LONGEST, row)
            np.copyto(symbols[:-1], symbols[1:].copy(), where=below)
            np.copyto(agenda[:-1], agenda[1:] - 1, where=below)
            skips, merges = np.flatnonzero(skipped), np.flatnonzero(~skipped)
            ranks[at[skips]] = NO_RANK + LONGEST
            draws[skips] += np.uint64(1)
            left[skips] = self._done(keys[columns[skips]], draws[skips])
            at, row, merged = at[merges], row[merges], merged[merges]
            flat[at] = merged
            ranks[at] = model.ranks(merged, flat.take(at + n)) + row
            after = np.flatnonzero(row)
            at = at[after] - n
            ranks[at] = model.ranks(flat.take(at), merged[after]) + row[after] - 1

    def pieces(self, parts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts, and where those of each part end; the key of a part decides what is skipped."""
        model, lengths = self.model, np.fromiter(map(len, parts), "i8", len(parts))
        text = model.symbols[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")]
        starts, counts, found = np.cumsum(lengths) - lengths, np.zeros(len(parts), "i8"), []
        short = np.flatnonzero((lengths > 0) & (lengths <= LONGEST))
        short = short[np.argsort(lengths[short], kind="stable")]
        for begin in range(0, len(short), self.most):
            chosen = short[begin:begin + self.most]
            # Parts of about equal length go together.
            for some in np.split(chosen, np.flatnonzero(np.diff((lengths[chosen] + 3) // 4)) + 1):
                rows = np.arange(lengths[some].max() + 1)[:, None]
                symbols = np.where(rows < lengths[some], text.take(starts[some] + rows, mode="clip"), np.int32(model.end))
                for columns, done in self._merge(symbols, keys[some]):
                    counts[some[columns]] = (done != model.end).sum(axis=0)
                    found.append((some[columns], done))
        for i in np.flatnonzero(lengths > LONGEST).tolist():
            skipped = ()
            if self.dropout:
                # No more than three merges a character can come up.
                draws = np.arange(3 * len(parts[i]))
                skipped = set((np.cumsum(self._done(np.full(len(draws), keys[i]), draws) + 1) - 1).tolist())
            ids = np.frombuffer(model.encode_part(parts[i], skipped)[0], "<i4")
            counts[i] = len(ids)
            found.append((np.array([i]), ids[:, None]))
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), "i4")
        for some, done in found:
            held = done != model.end
            ids[((ends - counts)[some] + np.arange(len(done))[:, None])[held]] = done[held]
        return self._spelled(ids, ends)

    def _spelled(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that are no piece as their bytes."""
        other = ids >= self.model.size
        if not other.any():
            return ids, ends
        different, which = np.unique(ids[other], return_inverse=True)
        spelled = [self.model._spelled(chr(c - self.model.size)) for c in different.tolist()]
        sizes = np.ones(len(ids), "i8")
        sizes[other] = np.array([len(x) // 4 for x in spelled])[which]
        longer = np.repeat(ids, sizes)
        longer[np.repeat(other, sizes)] = np.frombuffer(b"".join([spelled[i] for i in which.tolist()]), "<i4")
        return longer, np.concatenate([[0], np.cumsum(sizes)])[ends]

    def split(self, parts: list[str], keys: np.ndarray) -> list[bytes]:
        """Piece ids of each part, four bytes each."""
        ids, ends = self.pieces(parts, keys)
        return [x.tobytes() for x in np.split(ids, ends[:-1])] if parts else []


@kept_between_tasks
def _model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


@kept_between_tasks
def _splitter(model_file: str, dropout: float) -> Splitter:
    return Splitter(_model(model_file), dropout)


def encode(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id",
           text_col: str = "text", repeat_col: str | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """Piece ids of every text: id, piece_ids (array of int), decodes; one row per input row.

    A null or empty text has no pieces.  Characters that are no piece are
    written as their UTF-8 bytes, so every text can be decoded exactly;
    ``decodes`` says whether the ids gave back the text.  Rows of the same id
    and text get the same pieces unless ``repeat_col`` tells them apart.  The
    columns ``kept`` follow as they are.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        split = [PARTS.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(parts) for parts in split])
        ends = np.cumsum([0, *sizes])
        places = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        keys = _mixed(np.repeat(batch.column(2).to_numpy().view("u8"), sizes)
                      + places.astype("u8") * np.uint64(0x9E3779B97F4A7C15))
        found, part_ends = _splitter(model_file, dropout).pieces([p for parts in split for p in parts], keys)
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], part_ends])[ends].astype("i4")), pa.array(found))
        decodes = [a == (b or "") for a, b in zip(_model(model_file).decode(ids), texts)]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), ids, pa.array(decodes, pa.bool_()),
                                           *batch.columns[3:]], names=["id", "piece_ids", "decodes", *kept])

    key = F.xxhash64(F.lit(seed), id_col, text_col, *([repeat_col] if repeat_col else []))
    schema = ", ".join(["id long, piece_ids array<int>, decodes boolean",
                        *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)])
    return map_rows(docs.select(id_col, text_col, key.alias("key"), *kept), run, schema)


def decode(encoded: DataFrame, model_file: str, id_col: str = "id", ids_col: str = "piece_ids") -> DataFrame:
    """Texts of piece ids as ``encode`` gives them: id, text; null ids give an empty text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array(_model(model_file).decode(batch.column(1)), pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), texts], names=["id", "text"])

    return map_rows(encoded.select(id_col, ids_col), run, "id long, text string")
