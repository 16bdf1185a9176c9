"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of a word, one forwards and
one backwards; together they give each byte position a probability for each
language. A document's probabilities are the mean over all its positions.
State starts afresh at every word, so a task labels each distinct word only
once, however often it occurs.

The network is trained in numpy by backpropagation through time, on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, split

UNKNOWN = "und"
SAMPLE_DOCUMENTS, HIDDEN, STEPS, BATCH, LONGEST = 400, 8, 400, 768, 48
#: A text is in no language if more than this share of it looks like shuffled letters.
NOISE = 2 / 3
_REMEMBERED = 500_000


def _packed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes by position and word, lengths, order): words sorted by falling length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    out = np.zeros((int(lengths[0]) if len(words) else 0, len(words)), np.uint8)
    flat = np.frombuffer(b"".join([words[i] for i in order]), np.uint8)
    column = np.repeat(np.arange(len(words)), lengths)
    row = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, column] = flat
    return out, lengths, order


def _reversed(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each word's bytes from its last to its first."""
    row = lengths - 1 - np.arange(len(codes))[:, None]
    return np.where(row >= 0, np.take_along_axis(codes, np.maximum(row, 0), axis=0), 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(cell: dict[str, np.ndarray], codes: np.ndarray, active: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """The layer's state (hidden, words) after each position; only the first active[i] words reach position i."""
    hidden = cell["u"].shape[1]
    state = np.zeros((hidden, codes.shape[1]), np.float32)
    for i, n in enumerate(active):
        state = state[:, :n]
        given = cell["e"].T[codes[i, :n]].T
        gates = _sigmoid(given[: 2 * hidden] + cell["u"][: 2 * hidden] @ state)
        reset, update = gates[:hidden], gates[hidden:]
        fresh = np.tanh(given[2 * hidden :] + cell["u"][2 * hidden :] @ (reset * state))
        after = fresh + update * (state - fresh)
        if keep is not None:
            keep.append((state, reset, update, fresh))
        state = after
        yield state


def _backward(cell: dict[str, np.ndarray], codes: np.ndarray, active: np.ndarray, keep: list, outer: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the layer's weights, given the loss's gradients by state."""
    hidden = cell["u"].shape[1]
    grads = {k: np.zeros_like(v) for k, v in cell.items()}
    later = np.zeros((hidden, 0), np.float32)
    for i in range(len(active) - 1, -1, -1):
        state, reset, update, fresh = keep[i]
        d = outer[i].copy()
        d[:, : later.shape[1]] += later
        d_fresh = d * (1 - update) * (1 - fresh * fresh)
        d_mixed = cell["u"][2 * hidden :].T @ d_fresh
        d_reset = d_mixed * state * reset * (1 - reset)
        d_update = d * (state - fresh) * update * (1 - update)
        pre = np.concatenate([d_reset, d_update, d_fresh])
        grads["u"][: 2 * hidden] += pre[: 2 * hidden] @ state.T
        grads["u"][2 * hidden :] += d_fresh @ (reset * state).T
        np.add.at(grads["e"].T, codes[i, : active[i]], pre.T)
        later = d * update + d_mixed * reset + cell["u"][: 2 * hidden].T @ pre[: 2 * hidden]
    return grads


@dataclass
class Network:
    """Trained weights and the languages that they tell apart."""

    languages: list[str]
    ahead: dict[str, np.ndarray]
    back: dict[str, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def _states(self, codes: np.ndarray, lengths: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both layers' states at each (position, word) in use, and how many words reach each position."""
        active = np.searchsorted(-lengths, -np.arange(len(codes)), side="left")
        first = list(_forward(self.ahead, codes, active, keep and keep[0]))
        second = list(_forward(self.back, _reversed(codes, lengths), active, keep and keep[1]))
        return first, second, active

    def label(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its positions' probabilities by language (words, languages)."""
        total = np.zeros((len(words), len(self.languages)), np.float32)
        for start in range(0, len(words), 16_384):
            some = words[start : start + 16_384]
            codes, lengths, order = _packed(some)
            ahead, back, active = self._states(codes, lengths)
            hidden = self.out.shape[1] // 2
            columns = np.concatenate([np.arange(n) for n in active]) if len(active) else np.empty(0, np.int64)
            rows = np.repeat(np.arange(len(active)), active)
            begins = np.cumsum(active) - active
            mirrored = begins[lengths[columns] - 1 - rows] + columns
            logits = self.out[:, :hidden] @ np.concatenate(ahead, axis=1) + (self.out[:, hidden:] @ np.concatenate(back, axis=1))[:, mirrored] + self.bias[:, None]
            chances = np.exp(logits - logits.max(axis=0))
            chances /= chances.sum(axis=0)
            sums = np.stack([np.bincount(columns, weights=c, minlength=len(some)) for c in chances], axis=1)
            total[start + order] = sums
        return total


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + LONGEST] for i in range(0, len(word), LONGEST)]


class _Known:
    """The probabilities of words that a task has met, to label each only once."""

    def __init__(self, network: Network) -> None:
        self.network, self.rows, self.sums = network, {}, np.empty((0, len(network.languages)))

    def label(self, words: list[bytes]) -> np.ndarray:
        """For each word, the sum of its positions' probabilities by language; long words are read in pieces."""
        if len(self.rows) > _REMEMBERED:
            self.__init__(self.network)
        new = [w for w in words if w not in self.rows]
        if new:
            cut = [_pieces(w) for w in new]
            owner = np.repeat(np.arange(len(new)), [len(c) for c in cut])
            found = self.network.label([p for c in cut for p in c])
            added = np.stack([np.bincount(owner, weights=c, minlength=len(new)) for c in found.T], axis=1)
            self.rows.update(zip(new, range(len(self.sums), len(self.sums) + len(new)), strict=True))
            self.sums = np.concatenate([self.sums, added])
        return self.sums[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def _shuffled(words: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """As many made-up words: half of them draw the given words' letters as often as these do, half draw each letter alike."""
    letters = np.array(list(b" ".join(words).decode(errors="ignore").replace(" ", "")))
    plain, made = np.unique(letters), []
    for i, word in enumerate(words):
        made.append("".join(rng.choice(plain if i % 2 else letters, max(1, len(word.decode(errors="ignore"))))).encode()[:LONGEST])
    return made


def train(texts: list[str], languages: list[str], *, noise: bool = False, hidden: int = HIDDEN, steps: int = STEPS, batch: int = BATCH, seed: int = 5) -> Network:
    """Fit a network to labelled texts; every language counts the same, however many texts it has.

    With ``noise`` it also learns to tell shuffled letters from every language, as ``UNKNOWN``.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    pools = []
    for name in names:
        found = b" ".join(t.encode() for t, x in zip(texts, languages, strict=True) if x == name).split()
        pools.append([p for w in found for p in _pieces(w)])
    names, pools = [n for n, p in zip(names, pools, strict=True) if p], [p for p in pools if p]
    if noise and names:
        some = [pool[i] for pool in pools for i in rng.integers(0, len(pool), 20_000 // len(pools))]
        names, pools = [*names, UNKNOWN], [*pools, _shuffled(some, rng)]

    def cell() -> dict[str, np.ndarray]:
        return {"e": rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32).T, "u": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)).astype(np.float32)}

    net = Network(names, cell(), cell(), rng.normal(0, 0.3, (len(names), 2 * hidden)).astype(np.float32), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    weights = {"ae": net.ahead["e"], "au": net.ahead["u"], "be": net.back["e"], "bu": net.back["u"], "o": net.out, "c": net.bias}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        owner = rng.integers(0, len(names), batch)
        codes, lengths, order = _packed([pools[i][rng.integers(len(pools[i]))] for i in owner])
        owner, keep = owner[order], ([], [])
        ahead, back, active = net._states(codes, lengths, keep)
        d_ahead, d_back = [], [np.zeros_like(x) for x in back]
        grads = {"o": np.zeros_like(net.out), "c": np.zeros_like(net.bias)}
        count = int(active.sum())
        for i, n in enumerate(active):
            word = np.arange(n)
            place = lengths[:n] - 1 - i  # where the backward layer has read the same byte
            other = np.empty((hidden, n), np.float32)
            for p in np.unique(place):
                other[:, place == p] = back[p][:, word[place == p]]
            both = np.concatenate([ahead[i], other])
            logits = net.out @ both + net.bias[:, None]
            d = np.exp(logits - logits.max(axis=0))
            d /= d.sum(axis=0)
            d[owner[:n], word] -= 1
            d /= count
            grads["o"] += d @ both.T
            grads["c"] += d.sum(axis=1)
            inner = net.out.T @ d
            d_ahead.append(inner[:hidden])
            for p in np.unique(place):
                d_back[p][:, word[place == p]] += inner[hidden:, place == p]
        first = _backward(net.ahead, codes, active, keep[0], d_ahead)
        second = _backward(net.back, _reversed(codes, lengths), active, keep[1], d_back)
        grads |= {"ae": first["e"], "au": first["u"], "be": second["e"], "bu": second["u"]}
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():  # Adam
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", *, most: int = SAMPLE_DOCUMENTS, **options) -> Network:
    """Train on about ``most`` labelled documents of each language, chosen by a hash of their key.

    Null texts and labels teach nothing. Only this sample reaches Spark's
    driver.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("id")).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    rows = sorted((r.lang, r.text) for r in chosen.select("lang", "text").collect())
    return train([t for _, t in rows], [x for x, _ in rows], **options)


def with_language(docs: DataFrame, network: Network, text: str = "text", *, unknown: str = UNKNOWN, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add lang_pred and score (the document's pooled probability of that language, 0 to 1), or the names given by ``into``.

    Texts that are null or have no letter get ``unknown`` and score 0, as
    does every text if the network knows no language. Columns with these
    names are replaced, all others stay.
    """
    given = docs.drop(*into)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, known = network, _Known(network)  # a few thousand numbers, sent with the function
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                codes, starts, vocabulary = split(texts)
                names, scores = np.full(len(texts), unknown, object), np.zeros(len(texts))
                if net.languages and len(codes):
                    sums = known.label(pc.cast(vocabulary, pa.binary()).to_pylist())
                    total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums[codes], axis=0)])
                    chances = total[starts[1:]] - total[starts[:-1]]
                    size = chances.sum(axis=1)
                    best = chances.argmax(axis=1)
                    real = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (size > 0)
                    names[real] = np.array(net.languages, object)[best[real]]
                    scores[real] = np.minimum(1.0, chances[real, best[real]] / size[real])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], [*part.schema.names, *into])

    schema = given.withColumns({into[0]: F.lit("").cast("string"), into[1]: F.lit(0.0)}).schema
    return given.mapInArrow(label, schema)


def recognised(docs: DataFrame, network: Network, text: str = "text", *, noise: float = NOISE) -> DataFrame:
    """The documents whose text is in some language, by a network trained with ``noise``.

    Dropped are texts without a letter and those of which more than the share
    ``noise`` looks like shuffled letters. A network without languages can't
    judge any text, so all that have a letter stay.
    """
    lettered = docs.where(F.col(text).rlike(r"\p{L}"))
    if not network.languages:
        return lettered
    found = with_language(lettered, network, text, into=("_language", "_share"))
    return found.where((F.col("_language") != UNKNOWN) | (F.col("_share") <= noise)).select(*docs.columns)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its key as text, modulo ``parts``, is ``part``."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part
