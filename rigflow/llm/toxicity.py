"""Toxicity scores from a bidirectional gated recurrent network, trained in numpy.

A word enters as its own vector, if training saw it often enough, plus the vectors of its
four-byte character runs, which carry over to unseen forms. Two recurrent layers read
windows of words forwards and backwards, attention pools their states, and the pooled state
gives the window's probability. A document is scored over all its overlapping windows and
has the highest of their scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.llm.tables import written
from rigflow.llm.words import Words, slice_hashes, text_words
from rigflow.sources.tables import read_table

LABELLED_DOCS, LABELLED_CHARS = 4500, 12_000_000  # most labelled documents for training, and characters of them together
WINDOW, STRIDE = 64, 32
RUN = 4  # bytes in a character run
VECTOR, STATE = 16, 8
TURNS, BATCH, RATE = 11, 256, 0.01
THRESHOLD = 0.3


class Network(NamedTuple):
    """Known words and character runs (sorted hashes), weights, and the score of a text without words."""

    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]
    prior: float


class Vocabulary(NamedTuple):
    """Distinct words of some texts: their place among the known words, and their character runs."""

    word: np.ndarray
    owner: np.ndarray
    run: np.ndarray


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in ``known``, from 1 on; 0 for others."""
    at = np.searchsorted(known, hashes)
    return np.where(np.append(known, [np.uint64(0)])[at] == hashes, at + 1, 0) if len(known) else np.zeros(len(hashes), np.int64)


def _character_runs(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of all character runs of the words ``which``."""
    count = np.maximum(words.ends[which] - words.starts[which] - RUN + 1, 0)
    owner = np.repeat(np.arange(len(which)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + words.starts[which][owner]
    return owner, slice_hashes(words, start, RUN)


def _vectors(vocabulary: Vocabulary, weights: dict[str, np.ndarray]) -> np.ndarray:
    out = weights["word"][vocabulary.word]
    np.add.at(out, vocabulary.owner, weights["run"][vocabulary.run])
    return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words of texts: each window's text, first word and end."""
    size = np.diff(bounds)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(size)), count)
    start = bounds[:-1][text] + STRIDE * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    return text, start, np.minimum(start + WINDOW, bounds[1:][text])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(inputs: np.ndarray, tokens: np.ndarray, inside: np.ndarray, w: dict[str, np.ndarray], kept: list | None = None) -> np.ndarray:
    """Log-odds of windows. ``inputs`` has the gates' inputs of each distinct word, both directions
    side by side; ``tokens`` and ``inside`` are steps by windows. ``kept`` gets what :func:`backward` needs."""
    steps, n = tokens.shape
    states = np.zeros((steps, n, 2 * STATE), dtype=np.float32)
    trail = []
    for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        h = np.zeros((n, STATE), dtype=np.float32)
        side = np.ascontiguousarray(inputs[:, way * 3 * STATE:(way + 1) * 3 * STATE])
        for t in order:
            x, g = side[tokens[t]], h @ w[f"state{way}"]
            gates = _sigmoid(x[:, :2 * STATE] + g[:, :2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE:] + reset * g[:, 2 * STATE:])
            if kept is not None:
                trail.append((way, t, h, g[:, 2 * STATE:], keep, reset, new))
            h = np.where(inside[t][:, None], new + keep * (h - new), h)
            states[t, :, way * STATE:(way + 1) * STATE] = h
    focus = np.where(inside, states @ w["focus"], -1e9)
    share = np.exp(focus - focus.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    if kept is not None:
        kept += [trail, states, share, pooled]
    return pooled @ w["out"] + w["bias"]


def backward(error: np.ndarray, inputs: np.ndarray, tokens: np.ndarray, inside: np.ndarray, w: dict[str, np.ndarray], kept: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights in :func:`forward` and of ``inputs``, for ``error`` at the log-odds."""
    trail, states, share, pooled = kept
    grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
    at_pooled = error[:, None] * w["out"]
    along = states @ w["out"] * error
    at_focus = share * (along - (share * along).sum(axis=0))
    grad["focus"] = np.einsum("tn,tnh->h", at_focus, states)
    at_states = share[:, :, None] * at_pooled + at_focus[:, :, None] * w["focus"]
    at_inputs = np.zeros_like(inputs)
    for way in (0, 1):
        grad[f"state{way}"] = np.zeros_like(w[f"state{way}"])
        carry = np.zeros((tokens.shape[1], STATE), dtype=np.float32)
        for _, t, h, g, keep, reset, new in reversed([x for x in trail if x[0] == way]):
            total = carry + at_states[t, :, way * STATE:(way + 1) * STATE]
            here = total * inside[t][:, None]
            at_new = here * (1 - keep) * (1 - new * new)
            at_keep = here * (h - new) * keep * (1 - keep)
            at_reset = at_new * g * reset * (1 - reset)
            at_g = np.concatenate([at_keep, at_reset, at_new * reset], axis=1)
            grad[f"state{way}"] += h.T @ at_g
            carry = total - here + here * keep + at_g @ w[f"state{way}"].T
            np.add.at(at_inputs[:, way * 3 * STATE:(way + 1) * 3 * STATE], tokens[t], np.concatenate([at_keep, at_reset, at_new], axis=1))
    return grad, at_inputs


def _in_texts(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each distinct word (numbered from 0) the number of texts that it occurs in."""
    n = int(text.max()) + 1
    return np.bincount(np.unique(word * n + text) // n)


def _training_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of ``texts`` (sorted), each word's number among them, the texts' bounds, and
    number and hash of the distinct words' character runs. Texts are read in small lots."""
    none = np.empty(0, np.uint64)
    hashes, sizes, owners, runs, seen = [none], [np.zeros(1, np.int64)], [none], [none], none
    for words in text_words(pa.array(texts, pa.string())):
        found, first = np.unique(words.hashes, return_index=True)
        new = ~np.isin(found, seen)
        owner, run = _character_runs(words, first[new])
        hashes.append(words.hashes)
        sizes.append(np.diff(words.bounds))
        owners.append(found[new][owner])
        runs.append(run)
        seen = np.union1d(seen, found)
    distinct, word = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.searchsorted(distinct, np.concatenate(owners))
    order = np.argsort(owner, kind="stable")
    return distinct, word, np.cumsum(np.concatenate(sizes)), owner[order], np.concatenate(runs)[order]


def _tokens(start: np.ndarray, end: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(int((end - start).max()))[:, None]
    inside = start + steps < end
    return word[np.where(inside, start + steps, start)], inside


def _one_of_each(text: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The window with the highest rank of each text."""
    order = np.lexsort((rank, text))
    return order[np.append(text[order][1:] != text[order][:-1], True)]


def train(texts: list[str], labels: list[int], turns: int = TURNS, seed: int = 1, prior: float | None = None) -> Network:
    """Fit the network to labelled texts.

    The first two turns take random windows, with the label of their text. Each later one takes
    every text's most toxic window by the network at every third turn, and a random one of harmless texts:
    that is where a text's score comes from. ``prior`` is the score of a text without words; by default the
    share of toxic ``labels``, which is too high if toxic texts were preferred in choosing them.
    """
    rng = np.random.default_rng(seed)
    distinct, word, bounds, owner, run = _training_words(texts)
    toxic = np.array(labels, dtype=np.float32)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1 or not len(word):
        return Network(np.empty(0, np.uint64), np.empty(0, np.uint64), {}, share if prior is None else prior)
    known = distinct[_in_texts(word, np.repeat(np.arange(len(texts)), np.diff(bounds))) >= 8]
    uses = np.bincount(word, minlength=len(distinct))
    runs, where = np.unique(run, return_inverse=True)
    runs = runs[np.bincount(where, weights=uses[owner]) >= 8] if len(run) else runs
    vocabulary = Vocabulary(_places(known, distinct), owner, _places(runs, run))
    shapes = {"word": (len(known) + 1, VECTOR), "run": (len(runs) + 1, VECTOR), "in": (VECTOR, 6 * STATE), "in_bias": (6 * STATE,),
              "state0": (STATE, 3 * STATE), "state1": (STATE, 3 * STATE), "focus": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
    w = {k: (rng.standard_normal(s) * {"word": 0.1, "run": 0.05}.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    text, start, end = windows(bounds)
    step = 0
    by_owner = np.searchsorted(owner, np.arange(len(distinct) + 1))
    for turn in range(turns):
        drawn = [_one_of_each(text, rng.random(len(text)))]
        if turn < 2:
            drawn.append(_one_of_each(text, rng.random(len(text))))
        else:
            if turn % 3 == 2:
                worst = _one_of_each(text, _window_scores(w, vocabulary, word, start, end))
            drawn = [drawn[0][toxic[text[drawn[0]]] == 0], worst]
        order = rng.permutation(np.concatenate(drawn))
        batches = [order[i:i + BATCH] for i in range(0, len(order), BATCH)]
        for batch in (batches[i] for i in rng.permutation(len(batches))):
            tokens, inside = _tokens(start[batch], end[batch], word)
            seen, tokens = np.unique(tokens, return_inverse=True)
            tokens = tokens.reshape(inside.shape)
            size = by_owner[seen + 1] - by_owner[seen]
            mine = np.repeat(np.arange(len(seen)), size)
            which = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + by_owner[seen][mine]
            part = Vocabulary(vocabulary.word[seen], mine, vocabulary.run[which])
            part.word[rng.random(len(seen)) < 0.3] = 0  # so that character runs are learned for known words too
            vectors = _vectors(part, w)
            inputs, kept = vectors @ w["in"] + w["in_bias"], []
            error = (_sigmoid(forward(inputs, tokens, inside, w, kept)) - toxic[text[batch]]) / len(batch)
            grad, at_inputs = backward(error.astype(np.float32), inputs, tokens, inside, w, kept)
            at_vectors = at_inputs @ w["in"].T
            grad |= {"in": vectors.T @ at_inputs, "in_bias": at_inputs.sum(axis=0), "word": np.zeros_like(w["word"]), "run": np.zeros_like(w["run"])}
            np.add.at(grad["word"], part.word, at_vectors)
            np.add.at(grad["run"], part.run, at_vectors[part.owner])
            grad["word"][0] = grad["run"][0] = 0
            step += 1
            for k, g in grad.items():  # Adam
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                w[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-6)
            w["word"][0] = w["run"][0] = 0
    return Network(known, runs, w, share if prior is None else prior)


def _window_scores(w: dict[str, np.ndarray], vocabulary: Vocabulary, word: np.ndarray, start: np.ndarray, end: np.ndarray, batch: int = 4096) -> np.ndarray:
    inputs = _vectors(vocabulary, w) @ w["in"] + w["in_bias"]
    scores = np.empty(len(start), dtype=np.float32)
    for i in range(0, len(start), batch):
        scores[i:i + batch] = _sigmoid(forward(inputs, *_tokens(start[i:i + batch], end[i:i + batch], word), w))
    return scores


def score_texts(words: Words, network: Network) -> np.ndarray:
    """Highest window score of each text; the share of toxic labels for a text without words."""
    scores = np.full(len(words.bounds) - 1, -1.0)
    if network.weights and len(words.hashes):
        distinct, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        owner, run = _character_runs(words, first)
        text, start, end = windows(words.bounds)
        vocabulary = Vocabulary(_places(network.words, distinct), owner, _places(network.runs, run))
        np.maximum.at(scores, text, _window_scores(network.weights, vocabulary, word, start, end))
    return np.where(scores < 0, network.prior, scores)


def toxicity(text, network: Network):
    """Column of the toxicity scores (0 to 1) of a text column; a null text is an empty one."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(score_texts(words, network) for words in text_words(texts))]))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.pmod(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(4)) == 2, F.lit(False))


def longest_excerpt(lengths: list[int], room: int) -> int:
    """Greatest length to which texts may be cut so that together they fit into ``room``; at least 1."""
    most = 0
    for left, length in zip(range(len(lengths), 0, -1), sorted(lengths), strict=True):
        most = length
        if length * left > room:
            return max(room // left, 1)
        room -= length
    return max(most, 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS, chars: int = LABELLED_CHARS) -> Network:
    """Train on at most ``most`` labelled documents that aren't held out, chosen by a hash of their id.

    A third of the places is for toxic ones. Conflicting labels of a document count as toxic.
    Texts of any length train. Only if the chosen ones have more than ``chars`` characters
    together, the longest are cut to excerpts of equal length, from a place given by the hash.
    A text without words scores the toxic share of all labels that aren't held out.
    """
    labels = written(labels.where("doc_id is not null and toxic is not null").where(~held_out("doc_id"))
                     .groupBy("doc_id").agg((F.max("toxic") == 1).cast("int").alias("toxic")), "toxicity")
    first, second = (labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
                     for toxic, n in ((1, most // 3), (0, most - most // 3)))
    chosen = F.broadcast(first.union(second))  # at most ``most`` ids
    texts = written(docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").dropDuplicates(["doc_id"]), "toxicity")
    longest = longest_excerpt([r.n for r in texts.select(F.length("text").alias("n")).collect()], chars)
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - longest, F.lit(0)) + 1)
    rows = texts.select("doc_id", "toxic", F.substring("text", start.cast("int"), F.lit(longest)).alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    prior = labels.agg(F.avg("toxic")).first()[0]
    return train([r.text for r in rows], [r.toxic for r in rows], prior=prior)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more. Null and empty texts score the toxic
    share of all labels, so they stay unless that share reaches the threshold."""
    return docs.where(toxicity(F.col("text"), fit_toxicity(docs, labels)) < threshold)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(F.col("text"), network).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
