"""Sampled SentencePiece segmentations without replacement, and decoding.

A text's segmentations form a lattice: nodes are positions, edges are vocabulary pieces, or single
bytes for a character that is no piece.  Every segmentation has a Gumbel-perturbed log-probability,
and the ``k`` largest are a sample of ``k`` different ones.  They are found best first, in the manner of
an A* search: the segmentations not yet seen are kept as sets that share a beginning, each with the
exact maximum of its perturbed values (a Gumbel variable cut off at the maximum of the set it was
split from), and the set with the greatest maximum gives up its best member next.

No piece spans two words, so lattices are built once per distinct word and texts walk all of their
words at a time.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from staygate.llm.rows import add_columns
from staygate.llm.token_counts import SPACE_MARK, split_words

# Lattices of known words may take so many bytes; twenty for an edge.
REMEMBERED_BYTES = 60 << 20
EDGE_BYTES = 20
# The words of one more slice of texts come on top.
ROOM = REMEMBERED_BYTES // EDGE_BYTES * 5 // 4
WORDS_AT_ONCE = 4_096
SLOT_BITS = 19
STEP = np.uint64(0x9E3779B97F4A7C15)

SEGMENTATIONS = "segmentations array<struct<pieces:array<int>,log_prob:double,log_inclusion:double>>"
_SEGMENTATION = pa.struct([("pieces", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())])


class Vocabulary:
    """Pieces with log-weights, kept as a trie in flat arrays, and the bytes of every piece.

    A unigram model's scores are log-probabilities.  A merge model only ranks its pieces, which get
    the frequencies of Zipf's law.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, unigram = proto.SentencePiece, proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
        total = log(sum(1 / (r + 1) for r in range(len(proto.pieces))))
        pieces = {p.piece: (i, p.score if unigram else -log(1 - p.score) - total)
                  for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_pieces = np.zeros(256, np.int32)
        spelled = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        if len(spelled) < 256 or any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("the model needs a piece for every byte and none that spans two words")
        self.byte_pieces[list(spelled)] = list(spelled.values())
        self.rare = min(w for _, w in pieces.values()) - 1
        self.content = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else
                        p.piece.replace(SPACE_MARK, " ").encode() if p.type == kinds.NORMAL else b""
                        for p in proto.pieces]
        self.strings = pa.array(self.content, pa.binary())
        # The root is state 0; a step is keyed by its state and character.
        states = {"": 0} | {x: n for n, x in enumerate(sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}), 1)}
        steps = [(states[x[:-1]] << 21 | ord(x[-1]), n) for x, n in states.items() if n]
        self.steps = hash_tables(*(np.array(x, np.int64) for x in zip(*steps)))
        self.piece, self.weight = np.full(len(states), -1, np.int32), np.zeros(len(states))
        for x, (i, weight) in pieces.items():
            self.piece[states[x]], self.weight[states[x]] = i, weight

    def step(self, state: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The states that the characters lead to, 0 where no piece goes on so."""
        keys = state << 21 | character
        slots, found = slot(keys), np.zeros(len(keys), np.int64)
        for held, targets in self.steps:
            found += np.where(held[slots] == keys, targets[slots], 0)
        return found

    def decode(self, pieces: list[int]) -> str:
        """The text of a segmentation; the model's space before the first word is left out."""
        return b"".join(map(self.content.__getitem__, pieces)).decode(errors="replace")[1:]

    def decode_runs(self, pieces: np.ndarray, ends: np.ndarray) -> pa.Array:
        """``decode`` for many whole texts at once; ``ends`` has 0 and the end of each text's pieces."""
        spelled = self.strings.take(pa.array(pieces))
        offsets = np.frombuffer(spelled.buffers()[1], np.int32)[ends]
        texts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), spelled.buffers()[2])
        return pc.utf8_slice_codeunits(texts, 1)

    def spell(self, pieces: np.ndarray) -> np.ndarray:
        """Replace each character without a piece (kept as less than 0) by the pieces of its bytes."""
        if pieces.min(initial=0) >= 0:
            return pieces
        parts, at = [], 0
        for i in np.flatnonzero(pieces < 0).tolist():
            data = chr(-int(pieces[i])).encode(errors="replace")
            parts += [pieces[at:i], self.byte_pieces[np.frombuffer(data, np.uint8)]]
            at = i + 1
        return np.concatenate([*parts, pieces[at:]])


def slot(keys: np.ndarray) -> np.ndarray:
    """The place of each key in a hash table."""
    return (keys.astype(np.uint64) * STEP) >> np.uint64(64 - SLOT_BITS)


def hash_tables(keys: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables of (key, value) by slot; keys whose slot is taken go to the next table."""
    tables = []
    while len(keys):
        slots, first = np.unique(slot(keys), return_index=True)
        held, targets = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS, np.int32)
        held[slots], targets[slots] = keys[first], values[first]
        tables.append((held, targets))
        keys, values = np.delete(keys, first), np.delete(values, first)
    return tables


class WordLattices:
    """Lattices of words in flat arrays that grow.

    A word has a node for each of its characters.  Node ``n`` has the edges from ``first[n]`` to
    ``first[n + 1]``, longest first.  Edge ``e`` stands for ``piece[e]`` and leads to ``next[e]`` (-1: the end
    of the word).  ``reach[e]`` is the probability of its node's edges up to ``e``, ``log_prob[e]`` the log
    of its own and ``log_rest[e]`` that of all others.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.first = Growing(np.int64)
        self.reach, self.log_prob, self.log_rest = Growing(np.float32), Growing(np.float32), Growing(np.float32)
        self.piece, self.next = Growing(np.int32), Growing(np.int32)
        self.clear()

    def clear(self) -> None:
        self.starts: dict[str, int] = {}
        for held in (self.first, self.reach, self.log_prob, self.log_rest, self.piece, self.next):
            held.clear()
        self.first.extend([0])

    def add(self, words: set[str]) -> None:
        """Make the lattices of these words known; forgets all others when they take too much memory."""
        if self.piece.size * EDGE_BYTES > REMEMBERED_BYTES:
            self.clear()
        new = list(words.difference(self.starts))
        for first in range(0, len(new), WORDS_AT_ONCE):
            self._add(new[first:first + WORDS_AT_ONCE])

    def _add(self, new: list[str]) -> None:
        sizes = np.fromiter(map(len, new), np.int64, len(new)) + 1
        text = "".join(SPACE_MARK + w for w in new).replace(" ", SPACE_MARK)
        text = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        number, ends = self.first.size - 1, np.cumsum(sizes)
        self.starts.update(zip(new, (number + ends - sizes).tolist()))

        source, size, piece, weight = self._edges(text, np.repeat(ends, sizes))
        stop = np.repeat(ends, sizes)[source]
        ahead = self._ahead(source, source + size, stop, weight, len(text))
        target = source + size
        log_prob = weight + np.where(target < stop, ahead[np.minimum(target, len(text) - 1)], 0.0) - ahead[source]
        counts = np.bincount(source, minlength=len(text))
        last = np.cumsum(counts)
        summed = np.cumsum(np.exp(log_prob))
        reach = summed - np.r_[0.0, summed][last - counts][source]
        reach[last - 1] = 2.0  # the last edge takes what rounding leaves
        log_prob[counts[source] == 1] = 0.0
        with np.errstate(divide="ignore"):
            log_rest = np.log(-np.expm1(np.minimum(log_prob, 0.0)))
        for held, values in ((self.first, self.reach.size + last), (self.reach, reach), (self.log_prob, log_prob),
                             (self.log_rest, log_rest), (self.piece, piece),
                             (self.next, np.where(target < stop, number + target, -1))):
            held.extend(values)

    def _edges(self, text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, length, piece, log-weight) of every piece in the words, by start and longest first."""
        trie, at = self.vocabulary, np.arange(len(text))
        state, length, found = np.zeros(len(text), np.int64), 0, []
        while len(at):
            state, length = trie.step(state, text[at + length]), length + 1
            known = state > 0
            whole = trie.piece[state] >= 0
            found.append((at[whole], np.full(int(whole.sum()), length), trie.piece[state[whole]], trie.weight[state[whole]]))
            if length == 1 and not whole.all():  # characters that are no piece are spelled in bytes
                alone = at[~whole]
                codes = text[alone]
                n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                own = np.where(codes < 128, trie.byte_pieces[codes & 127], -codes)
                found.append((alone, np.ones(len(alone), np.int64), own.astype(np.int32), trie.rare * n_bytes))
            more = known & (at + length < stop[at])
            at, state = at[more], state[more]
        columns = [np.concatenate(c) for c in zip(*reversed(found))]
        order = np.argsort(columns[0], kind="stable")
        return tuple(c[order] for c in columns)

    @staticmethod
    def _ahead(source, target, stop, weight, size) -> np.ndarray:
        """For each node the log of the summed weight of all ways to the end of its word, last nodes first."""
        ahead, left = np.zeros(size + 1), stop - source
        # Numpy sorts 16-bit numbers in linear time.
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        cuts = np.r_[0, np.flatnonzero(np.diff(left[order])) + 1, len(order)]
        for low, high in zip(cuts, cuts[1:]):
            edges = order[low:high]
            ways = weight[edges] + np.where(target[edges] < stop[edges], ahead[target[edges]], 0.0)
            nodes = source[edges]
            heads = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
            ahead[nodes[heads]] = np.logaddexp.reduceat(ways, heads)
        return ahead

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each of the nodes to the end of its word: all edges in order, and where
        the edges of each begin (with the end of the last).  A way depends on its own seed alone."""
        first, reach, following = self.first.values, self.reach.values, self.next.values
        way, taken, length = np.arange(len(nodes)), [], np.zeros(len(nodes), np.int64)
        while len(nodes):
            seeds = seeds + STEP
            draw, edges = uniform(seeds), first[nodes]
            later = np.flatnonzero(draw >= reach[edges])
            while len(later):
                edges[later] += 1
                later = later[draw[later] >= reach[edges[later]]]
            taken.append((way, edges))
            length[way] += 1
            nodes = following[edges]
            more = np.flatnonzero(nodes >= 0)
            nodes, way, seeds = nodes[more], way[more], seeds[more]
        begins = np.concatenate([[0], np.cumsum(length)])
        path = np.empty(int(begins[-1]), np.int64)
        for step, (way, edges) in enumerate(taken):
            path[begins[way] + step] = edges
        return path, begins


def uniform(seeds: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each 64-bit seed (the mixing function of SplitMix64)."""
    mixed = (seeds ^ (seeds >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(40)).astype(np.float32) * np.float32(2 ** -24)


class Growing:
    """An array that takes more values at its end, with room for as many as are remembered.

    Memory that is not written to is not taken, so the room costs nothing before it is used; arrays that grew by
    copies would hold their values twice and leave gaps that the process keeps.
    """

    def __init__(self, kind: type):
        self._held = np.empty(ROOM, kind)
        self.clear()

    def clear(self) -> None:
        self.size, self.values = 0, self._held[:0]

    def extend(self, values) -> None:
        end = self.size + len(values)
        if end > len(self._held):
            held = np.empty(end + end // 2, self._held.dtype)
            held[:self.size] = self._held[:self.size]
            self._held = held
        self._held[self.size:end] = values
        self.size, self.values = end, self._held[:end]


def sample_texts(words: list[np.ndarray], seeds: list[int], lattices: WordLattices,
                 k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """``sample_paths`` of each text, given the first node of each of its words.

    ``k`` independent segmentations of all texts are walked first, all words at a time.
    """
    nodes, ends = np.concatenate(words), np.cumsum([len(w) for w in words])
    own = np.repeat(np.array(seeds, np.uint64), [len(w) for w in words])
    place = (np.arange(len(nodes)) - np.repeat(ends - [len(w) for w in words], [len(w) for w in words])).astype(np.uint64)
    drawn = []
    for copy in range(k):
        own = own * np.uint64(6364136223846793005) + np.uint64(copy + 1)
        drawn.append(lattices.walk(nodes, own ^ (place * np.uint64(0xD6E8FEB86659FD93))))
    return [sample_paths([(path, begins[end - len(w):end + 1]) for path, begins in drawn], lattices,
                         np.random.Generator(np.random.SFC64(seed)))
            for w, end, seed in zip(words, ends.tolist(), seeds)]


def sample_paths(drawn: list[tuple[np.ndarray, np.ndarray]], lattices: WordLattices,
                 random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """As many different segmentations of a text as independent ones were ``drawn``, best first.

    Each is (edges, log-probability, log of its chance to be among them); there are fewer if the text
    has no more.  A drawn one is given as edges and where each word's begin.  The first is taken as it
    is, a later one where it follows the point at which it leaves what was found before.
    """
    log_prob, log_rest, following = lattices.log_prob.values, lattices.log_rest.values, lattices.next.values
    paths, bounds, remains, k = [], [], [], len(drawn)
    path, changed, ways, top = drawn[0][0][drawn[0][1][0]:drawn[0][1][-1]], 0, None, float(random.gumbel())
    while True:
        chance = log_prob[path].astype(np.float64)
        # The set at a step holds what follows the path up to there and then leaves it.
        sets = np.cumsum(chance) - chance + log_rest[path]
        if ways is not None:
            with np.errstate(divide="ignore"):
                sets[changed] = chance[:changed].sum() + np.log(np.exp(log_prob[ways], dtype=np.float64).sum())
        limits = np.full(len(path), -np.inf)
        limits[changed:] = gumbels_below(sets[changed:], top, random)
        paths.append((path, float(chance.sum())))
        bounds.append(limits)
        remains.append((changed, ways))
        best = max(range(len(bounds)), key=lambda i: bounds[i].max(initial=-np.inf))
        top = float(bounds[best].max(initial=-np.inf))
        if len(paths) == k or top == -np.inf:
            return [(p, chance, log_inclusion(chance - top)) for p, chance in paths]
        # The set with the greatest bound gives up its best member; what remains of it goes with that.
        parent, changed = paths[best][0], int(bounds[best].argmax())
        bounds[best][changed] = -np.inf
        ways = remains[best][1] if changed == remains[best][0] else None
        if ways is None:
            node = np.searchsorted(lattices.first.values, parent[changed], "right") - 1
            ways = np.arange(*lattices.first.values[[node, node + 1]])
            ways = ways[ways != parent[changed]]
        share = np.exp(log_prob[ways], dtype=np.float64)
        edge = random.choice(ways, p=share / share.sum())
        ways = ways[ways != edge]
        word_end, node = [edge], following[edge]
        while node >= 0:
            reach = lattices.reach.values[slice(*lattices.first.values[node:node + 2])]
            word_end.append(lattices.first.values[node] + np.searchsorted(reach, random.random(), "right"))
            node = following[word_end[-1]]
        edges, begins = drawn[len(paths)]
        word = int(np.count_nonzero(following[parent[:changed]] < 0)) + 1
        path = np.concatenate([parent[:changed], word_end, edges[begins[word]:begins[-1]]])


def gumbels_below(locations: np.ndarray, top: float, random: np.random.Generator) -> np.ndarray:
    """Gumbel variables at the locations, given that none is above ``top``."""
    return -np.logaddexp(-top, np.log(random.standard_exponential(len(locations))) - locations)


def log_inclusion(lead: float) -> float:
    """Log of the chance that a log-probability passes, once perturbed, a threshold ``lead`` below it."""
    return lead if lead < -30 else float(np.log(-np.expm1(-np.exp(min(lead, 30.0)))))


def sample_pieces(docs: DataFrame, model_file: str, k: int = 2, key_col: str = "doc_id", text_col: str = "text",
                  seed: int = 0) -> DataFrame:
    """``docs`` with ``segmentations``: ``k`` different ones of each whole text, sampled by probability;
    and with ``decoded``, the text that the first of them spells.

    Each has its piece ids, its log-probability given the text, and the log of its inclusion
    probability, for unbiased estimates.  A text with fewer segmentations has them all.  The sample
    depends on ``seed`` and the row's key alone.  A null or empty text has one, which is empty.
    A literal space mark in a text decodes to a space, as in the model's own library.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def start():
        lattices = WordLattices(Vocabulary(model))

        def compute(keys, texts):
            words = [split_words(t or "") for t in texts]
            lattices.add(set().union(*words))
            nodes = [np.fromiter(map(lattices.starts.__getitem__, w), np.int64, len(w)) for w in words]
            found = sample_texts(nodes, [xxhash.xxh64_intdigest(repr(key), seed) for key in keys], lattices, k)
            return _as_arrow(found, lattices)
        return compute

    return add_columns(docs, [key_col, text_col], f"{SEGMENTATIONS}, decoded string", start)


def _as_arrow(found: list[list[tuple[np.ndarray, float, float]]], lattices: WordLattices) -> list[pa.Array]:
    """The segmentations of each text, and the text that its first one spells."""
    vocabulary, pieces = lattices.vocabulary, lattices.piece.values
    every = [(vocabulary.spell(pieces[path]), p, i) for paths in found for path, p, i in paths]
    ends = np.cumsum([0, *(len(ids) for ids, _, _ in every)], dtype=np.int32)
    ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([ids for ids, _, _ in every])))
    each = pa.StructArray.from_arrays([ids, pa.array([p for _, p, _ in every], pa.float64()),
                                       pa.array([i for _, _, i in every], pa.float64())], fields=list(_SEGMENTATION))
    texts = np.cumsum([0, *map(len, found)], dtype=np.int32)
    first = [every[n][0] for n in texts[:-1]]
    return [pa.ListArray.from_arrays(texts, each),
            vocabulary.decode_runs(np.concatenate(first), np.cumsum([0, *map(len, first)]))]


def decode_pieces(segmented: DataFrame, model_file: str, pieces_col: str = "pieces") -> DataFrame:
    """``segmented`` with ``decoded``, the text that its piece ids spell; null ids give a null text."""
    with open(model_file, "rb") as f:
        model = f.read()

    def start():
        vocabulary = Vocabulary(model)
        return lambda rows: [pa.array([None if ids is None else vocabulary.decode(ids) for ids in rows], pa.string())]

    return add_columns(segmented, [pieces_col], "decoded string", start)
