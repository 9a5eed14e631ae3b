"""Scoring texts for toxicity by the insults they hold, also where these are spelled with gaps.

Two words are alike if they share letters in the same order, closer letters counting more: a
string kernel over subsequences of three letters. A support vector machine separates the words
that toxic rows have in excess from other words, in the space that a few landmark words span.
All landmarks together are one weight for each three letters, so that a text is scored in one pass.
A text's probability follows from its most insulting word and from the share of insulting words: where
insults are built on a common stem, ordinary texts have such a word now and then as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.llm.rows import id_and_text, map_rows, read_table

#: Labelled rows that the model is fitted on, taken by the hash of their id.
SAMPLE_ROWS = 8_000
#: Ordinary words that it is tried on, those that it learns as such, and those that serve as landmarks.
OTHER_WORDS, LEARNED_WORDS, LANDMARKS = 40_000, 3_000, 96
#: Share of toxic rows among those with an insult.
PURITY = 0.4
#: Letters of a word's beginning that count as a word too, as insults may share a stem.
STEM = 5
#: Words that toxic rows have in excess, at most; there are far fewer insults in use.
INSULTS = 400
#: Weight of a step to the next letter but one, and the longest step within a subsequence.
DECAY, REACH = 0.6, 3
#: Weight of subsequences from the very start of a word, which tell a stem from the same letters elsewhere.
START = 0.2
PENALTY = 10.0
THRESHOLD = 0.7

#: Letters are 1 to 26 in either case; bytes that tell other letters apart share 27 to 31, and the space
#: before a word is 0. Digits, punctuation and the first bytes of other letters are left out.
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(128, 192) % 5
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_USED = _SPACE | (_LETTER > 0)
N_LETTERS = 32
N_FEATURES = N_LETTERS**3

#: Per text the margin of its most insulting word, and the logarithm of the share of insulting words.
EVIDENCE = pa.schema({"doc_id": pa.int64(), "strongest": pa.float64(), "share": pa.float64()}.items())
#: What every text is taken to have beside its own words, so that short ones give no extreme share.
PRIOR_INSULTS, PRIOR_WORDS = 0.1, 20


def subsequences(text: bytes) -> tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The number of words, and for all steps the word and letters of each subsequence with their weight."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    data = data[_USED[data]]
    inside, letters = ~_SPACE[data], _LETTER[data]
    before = np.append(inside[1:] & ~inside[:-1], False)  # the space before a word belongs to it
    word = np.cumsum(before) * (inside | before)
    found = []
    for a in range(1, REACH + 1):
        for b in range(1, REACH + 1):
            if len(data) > a + b:
                at = np.flatnonzero((word[: -a - b] == word[a + b :]) & (word[: -a - b] > 0))
                feature = (letters[at] * N_LETTERS + letters[at + a]) * N_LETTERS + letters[at + a + b]
                weight = DECAY ** (a + b - 2) * np.where(letters[at] > 0, 1, START)
                found.append((word[at] - 1, feature, weight))
    return int(before.sum()), found


def kernel_values(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Per word of the text its product with each column of ``weights``, for words of length one."""
    n_words, found = subsequences(text)
    total, length = np.zeros((n_words, weights.shape[1])), np.zeros(n_words)
    for word, feature, weight in found:
        for column in range(weights.shape[1]):
            total[:, column] += np.bincount(word, weight * weights[feature, column], n_words)
        length += np.bincount(word, weight**2, n_words)
    return total / np.sqrt(np.maximum(length, 1e-9))[:, None]


def word_vectors(words: list[str]) -> np.ndarray:
    """One column for each word: its subsequences, scaled to length one."""
    vectors = np.zeros((N_FEATURES, len(words)))
    for column, word in enumerate(words):
        length = 0.0
        for _, feature, weight in subsequences(word.encode())[1]:
            np.add.at(vectors[:, column], feature, weight)
            length += (weight**2).sum()
        vectors[:, column] /= np.sqrt(max(length, 1e-9))
    return vectors


@dataclass
class Model:
    """``weights`` of each three letters; a word is insulting if they add up to more than ``border``.

    A text's probability is logistic in its evidence, with ``slopes`` for both parts and the level.
    """

    weights: np.ndarray
    border: float = 1.0
    slopes: tuple[float, float, float] = (0.0, 0.0, -3.0)

    def evidence(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            # Texts go in pieces that end at a space, which bounds the memory for long ones.
            strongest, insults, n_words, text, at = -1.0, 0, 0, text or b"", 0
            while at < len(text):
                end = text.find(b" ", at + 500_000)
                end = len(text) if end < 0 else end
                margins = kernel_values(text[at:end], self.weights)[:, 0] - self.border
                strongest = max(strongest, margins.max(initial=-1.0))
                insults, n_words, at = insults + int((margins > 0).sum()), n_words + len(margins), end
            yield doc_id, float(strongest), float(np.log((insults + PRIOR_INSULTS) / (n_words + PRIOR_WORDS)))


def separating_weights(rows_with: dict[str, int], others: list[str]) -> tuple[np.ndarray, float]:
    """Nyström features of the words against the landmarks, then a squared-hinge support vector machine.

    An insult weighs by the rows that have it, so that a rare word gives way to ordinary ones like it.
    """
    insults = list(rows_with)
    landmarks = word_vectors(insults[: LANDMARKS // 2] + others[:LANDMARKS])
    values, axes = np.linalg.eigh(landmarks.T @ landmarks)
    used = values > 1e-6
    to_features = landmarks @ (axes[:, used] / np.sqrt(values[used]))
    rows = kernel_values(" ".join(insults + others).encode(), to_features)
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    y = np.where(np.arange(len(rows)) < len(insults), 1.0, -1.0)
    cost = np.concatenate([list(rows_with.values()), np.ones(len(others))])
    learned = np.arange(len(rows)) < len(insults) + LEARNED_WORDS
    for _ in range(4):
        solution = support_vectors(rows[learned], y[learned], PENALTY * cost[learned])
        # The ordinary words that look most like insults join the next fit.
        learned[np.argsort(np.where(learned, -np.inf, rows @ solution))[-LEARNED_WORDS // 3 :]] = True
    return (to_features @ solution[:-1])[:, None], -float(solution[-1])


def support_vectors(rows: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The separating plane with the least squared hinge loss."""
    solution = np.zeros(rows.shape[1])
    for _ in range(30):
        support = y * (rows @ solution) < 1
        weighted = rows[support] * cost[support, None]
        solution = np.linalg.solve(weighted.T @ rows[support] + np.eye(len(solution)), weighted.T @ y[support])
    return solution


def logistic_fit(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Slopes and level of the label's probability by Newton's method, held back by a weak prior."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    theta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * theta
        theta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(theta)), slope)
    return tuple(map(float, theta))


def excess_words(texts: DataFrame) -> tuple[dict[str, int], list[str]]:
    """Words that toxic rows have beyond chance with the number of these rows, and a sample of the others.

    A word counts once in a row, with one of the words that follow it, and rows where these are the
    same count as one, toxic if all of them are: neither long texts nor many copies of a text weigh
    more than others. The evidence against the overall share of toxic pairs has to outweigh the
    number of words that are tried.
    """
    letters = F.regexp_replace(F.lower("text"), r"[\x21-\x60\x7B-\x7F]+", "")
    words = texts.select("doc_id", "toxic", F.split(letters, r"[\x20\x09-\x0D]+").alias("word"))
    pairs = F.array_distinct(F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("next")))
    pair = words.select("doc_id", "toxic", F.explode(pairs).alias("pair"))
    forms = F.array_distinct(F.array("pair.word", F.substring("pair.word", 1, STEM)))
    pair = pair.select("doc_id", "toxic", "pair", F.explode(forms).alias("word")).filter("length(word) > 2")
    in_row = pair.groupBy("doc_id", "word").agg(F.min("pair.next").alias("next"), F.min("toxic").alias("toxic"))
    once = in_row.groupBy("word", "next").agg(F.min("toxic").alias("toxic"))
    counts = once.groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).persist()
    n_words, toxic, total = counts.agg(F.count("*"), F.sum("t"), F.sum("n")).first()
    if not toxic or toxic == total:
        return {}, []
    share, t, n = toxic / total, F.col("t"), F.col("n")
    clean = F.when(n > t, (n - t) * F.log((n - t) / (n * (1 - share)))).otherwise(0)
    evidence = F.when(t > n * share, t * F.log(t / (n * share)) + clean).otherwise(0)
    least = np.log(n_words) + 2
    counts = counts.withColumn("evidence", evidence)
    insults = counts.filter((F.col("evidence") > least) & (t >= PURITY * n)).orderBy(F.desc("evidence"), "word").limit(INSULTS)
    others = counts.filter((F.col("evidence") < least / 2) | (t < n / 2)).orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS)
    found, other_words = {r.word: r.t for r in insults.collect()}, [r.word for r in others.collect()]
    counts.unpersist()
    # A beginning that nearly always goes on to the same insult is no stem of its own.
    single = {w[:STEM] for w, rows in found.items() if len(w) > STEM and rows > 0.7 * found.get(w[:STEM], rows * 2)}
    return {w: rows for w, rows in found.items() if w not in single}, other_words


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled rows of ``docs``; without any excess of words every text scores the same."""
    chosen = (
        labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLE_ROWS)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        insults, others = excess_words(sample)
        if not insults or not others:
            return Model(np.zeros((N_FEATURES, 1)))
        model = Model(*separating_weights(insults, others))
        found = map_rows(id_and_text(sample), model.evidence, EVIDENCE).join(F.broadcast(chosen), "doc_id")
        rows = np.array(found.select("strongest", "share", "toxic").collect(), float)
        model.slopes = logistic_fit(rows[:, :2], rows[:, 2])
        return model
    finally:
        sample.unpersist()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the ``score`` of its whole text, from 0 to 1. No text, no insult."""
    strongest, share, level = model.slopes
    probability = 1 / (1 + F.exp(-(strongest * F.col("strongest") + share * F.col("share") + level)))
    return map_rows(id_and_text(docs), model.evidence, EVIDENCE).select("doc_id", probability.alias("score"))


def held_out() -> F.Column:
    """A third of all ids, on which the model is measured and never fitted."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
