"""Language-model scores by a hierarchical Pitman-Yor process over word pairs, words and characters.

Every word is a restaurant for the words that follow it, and a text's end is one for first words.
The followers are customers, seated at tables, and each table sends one customer
to the word restaurant, which all these share as their parent.  It serves every word at a table of its own.
Its base gives half of its mass evenly to the known words and to all unknown ones together,
and half to words as a character model spells them.  In that model every context of up to three characters is a restaurant: the characters that
follow it are customers, seated at tables, and each table sends one customer
to the restaurant of the context without its oldest character.  All contexts
that end alike share their parents.  Seating is sampled by Gibbs sweeps and
the predictive probabilities are averaged over the sweeps.

Contexts with the same newest character share parents up to the root, so Spark
samples each such family in a task of its own; only the root's 64 counts pass
between families.  A family holds at most 64 ** 3 n-grams whatever the size of
the collection, and a sweep's cost grows with the logarithm of the counts.

Word pairs grow with the collection.  Texts are therefore read in chunks, and a chunk sends each of its
different pairs once, in arrays, to the task that seats the pair's restaurant.  What the pair gets there
comes back in the same order, so neither way needs a row for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.arrays import Block, mix, text_blocks
from tipoff.llm.characters import (BITS, ORDER, SYMBOLS, WORD_END, BackoffModel, count_grams, grams,
                                   learn_alphabet, look_up, mask)
from tipoff.llm.tables import documents, in_fold, stored

DISCOUNTS = (0.5, 0.6, 0.7, 0.75)
STRENGTH = 1.0
BURN_IN = 5
SWEEPS = 10
ROOT_ROUNDS = 2
ONE_BY_ONE = 16
CROWD_GROWTH = 0.2
FOLDS, HELD_OUT_FOLD = 10, 0
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
EVEN_SHARE = 0.5
PAIR_DISCOUNT = 0.8
PAIR_BURN_IN = 2
PAIR_SWEEPS = 3
CHUNK_CHARS = 1 << 22
TASK_CUSTOMERS = 1 << 19
#: Stands for a text's end among the hashes of words.
END = 0


def sample_tables(customers: np.ndarray, pull: np.ndarray, discount: float,
                  rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish anew and return how many tables they take.

    With i customers at t tables the next one opens a table with probability
    pull / (i - discount * t + pull).  The first ``ONE_BY_ONE`` customers are
    drawn singly.  After them crowds of a fixed share of those seated come at
    once, and the tables they open are a Poisson number with the same mean.
    """
    tables = (customers > 0).astype(np.float64)
    left = np.arange(len(tables))
    for seated in range(1, ONE_BY_ONE):
        left = left[customers[left] > seated]
        own = pull[left]
        tables[left] += rng.random(len(left)) * (seated - discount * tables[left] + own) < own
    left = np.flatnonzero(customers > ONE_BY_ONE)
    seated = np.full(len(left), float(ONE_BY_ONE))
    while len(left):
        come = np.minimum(customers[left] - seated, np.ceil(seated * CROWD_GROWTH))
        own = pull[left]
        opened = rng.poisson(own * np.log1p(come / (seated - discount * tables[left] + own)))
        tables[left] += np.minimum(opened, come)
        seated += come
        more = seated < customers[left]
        left, seated = left[more], seated[more]
    return tables


class Family:
    """The restaurants of all contexts that end in one character."""

    def __init__(self, code: np.ndarray, n: np.ndarray, root: np.ndarray, seed: int):
        self.rng = np.random.default_rng(seed)
        self.root = root
        self.keys = {ORDER: code.astype(np.int64)}
        self.customers = {ORDER: n.astype(np.float64)}
        self.parent, self.context, self.of = {}, {}, {}
        for order in range(ORDER, 1, -1):
            self.context[order], self.of[order] = np.unique(self.keys[order] >> BITS, return_inverse=True)
            if order > 2:
                self.keys[order - 1], self.parent[order] = np.unique(
                    self.keys[order] & mask(order - 1), return_inverse=True)
        self.tables = {ORDER: np.ones(len(code))}
        for order in range(ORDER, 2, -1):
            self.customers[order - 1] = np.bincount(self.parent[order], self.tables[order])
            self.tables[order - 1] = np.ones(len(self.keys[order - 1]))

    def predict(self) -> tuple[dict, dict, dict]:
        """By n-gram length: probabilities, those of the parents, and the contexts' weights of them."""
        probs, parents, weights = {}, {}, {}
        for order in range(2, ORDER + 1):
            of, d = self.of[order], DISCOUNTS[order - 1]
            total = STRENGTH + np.bincount(of, self.customers[order])
            weights[order] = (STRENGTH + d * np.bincount(of, self.tables[order])) / total
            parents[order] = (self.root[self.keys[2] & mask(1)] if order == 2
                              else probs[order - 1][self.parent[order]])
            own = (self.customers[order] - d * self.tables[order]) / total[of]
            probs[order] = own + weights[order][of] * parents[order]
        return probs, parents, weights

    def sweep(self) -> None:
        """Reseat every restaurant once, longest contexts first."""
        for order in range(ORDER, 1, -1):
            _, parents, _ = self.predict()
            d = DISCOUNTS[order - 1]
            size = np.bincount(self.of[order], self.tables[order])
            pull = (STRENGTH + d * size[self.of[order]]) * parents[order]
            self.tables[order] = sample_tables(self.customers[order], pull, d, self.rng)
            if order > 2:
                self.customers[order - 1] = np.bincount(self.parent[order], self.tables[order])

    def sample(self) -> pd.DataFrame:
        """Averages over the kept sweeps, as rows (part, code, value)."""
        sums: dict[str, np.ndarray] = {}
        for k in range(BURN_IN + SWEEPS):
            self.sweep()
            if k < BURN_IN:
                continue
            probs, _, weights = self.predict()
            tables = np.bincount(self.keys[2] & mask(1), self.tables[2], minlength=SYMBOLS)
            for part, values in [*((f"prob{o}", v) for o, v in probs.items()),
                                 *((f"weight{o}", v) for o, v in weights.items()), ("tables", tables)]:
                sums[part] = sums.get(part, 0) + values / SWEEPS
        codes = {**{f"prob{o}": k for o, k in self.keys.items()},
                 **{f"weight{o}": c for o, c in self.context.items()}, "tables": np.arange(SYMBOLS)}
        return pd.concat([pd.DataFrame({"part": part, "code": codes[part].astype(np.int32), "value": values})
                          for part, values in sums.items()], ignore_index=True)


def root_probs(customers: np.ndarray) -> np.ndarray:
    """Predictive probabilities of the root, whose base is uniform over the symbols."""
    d, tables = DISCOUNTS[0], (customers > 0).astype(float)
    total = STRENGTH + customers.sum()
    return (customers - d * tables + (STRENGTH + d * tables.sum()) / SYMBOLS) / total


def train(texts: DataFrame) -> tuple[np.ndarray, BackoffModel]:
    """Alphabet and sampled model of all rows of ``text``."""
    alphabet = learn_alphabet(texts)
    counts = stored(count_grams(texts, alphabet), "character-grams")
    newest = F.shiftright("code", BITS).bitwiseAND(SYMBOLS - 1)
    pairs = counts.select("code", newest.alias("newest")).distinct()
    root = np.zeros(SYMBOLS)
    for row in (pairs.select((F.col("code").bitwiseAND(SYMBOLS - 1)).alias("s"), "newest").distinct()
                .groupBy("s").count().collect()):
        root[row["s"]] = row["count"]
    for turn in range(ROOT_ROUNDS):
        probs = root_probs(root)

        def family(key: tuple[int, ...], rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("code")
            return Family(rows["code"].to_numpy(), rows["n"].to_numpy(), probs, 1000 * turn + int(key[0])).sample()

        sampled = stored(counts.groupBy(newest.alias("newest"))
                         .applyInPandas(family, "part string, code int, value double"), "seatings")
        tables = sampled.where("part = 'tables'").groupBy("code").agg(F.sum("value").alias("n")).collect()
        for row in tables:
            root[row["code"]] = row["n"]
    parts = dict(list(sampled.where("part <> 'tables'").toPandas().sort_values("code").groupby("part")))
    empty = pd.DataFrame({"code": np.zeros(0, np.int64), "value": np.zeros(0)})
    column = lambda part, name: parts.get(part, empty)[name].to_numpy()
    orders = range(2, ORDER + 1)
    return alphabet, BackoffModel(
        [np.arange(SYMBOLS), *(column(f"prob{o}", "code") for o in orders)],
        [root_probs(root), *(column(f"prob{o}", "value") for o in orders)],
        [np.zeros(1, int), *(column(f"weight{o}", "code") for o in orders)],
        [np.ones(1), *(column(f"weight{o}", "value") for o in orders)])


@dataclass
class WordRestaurant:
    """Totals of the word level and its commonest words, sorted by hash."""

    tokens: int
    tables: int
    ends: int
    discount: float
    words: np.ndarray
    counts: np.ndarray

    def mix(self, customers: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Probability of words with so many customers, if characters give them ``spelling``.

        All unknown words together have the even share of one known word, each by its spelling.
        """
        total = STRENGTH + self.tokens
        base = np.where(customers > 0, 1.0, spelling) * (EVEN_SHARE / (self.tables + 1)) + spelling * (1 - EVEN_SHARE)
        return (np.maximum(customers - self.discount, 0.0) / total
                + base * ((STRENGTH + self.discount * self.tables) / total))

    def rare(self, words: np.ndarray) -> np.ndarray:
        """The different ones of ``words`` that are not among the commonest."""
        words = np.unique(words)
        return words[~look_up(self.words, words)[1]] if len(self.words) else words

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often words occur; those beyond the commonest have their mean count."""
        others = self.tokens - self.ends - self.counts.sum()
        counts = np.full(len(words), others / max(1, self.tables - 1 - len(self.words)))
        if len(self.words):
            at, common = look_up(self.words, words)
            counts[common] = self.counts[at[common]]
        counts[words == END] = self.ends
        return counts


def spell(words: str, alphabet: np.ndarray, model: BackoffModel) -> np.ndarray:
    """Log probability of each word's characters and its end, given that a word or the text's end comes."""
    # The first word only stands before the others, and the text's end is spelled last.
    spelled = grams([f"a {words}"], alphabet)
    symbol = spelled.code & mask(1)
    last = np.flatnonzero(symbol <= WORD_END)
    first = np.concatenate(([0], last[:-1] + 1))
    place = np.arange(len(symbol)) - np.repeat(first, last - first + 1)
    logs = np.zeros(len(symbol))
    for order in range(2, ORDER + 1):
        these = place == order - 2 if order < ORDER else place >= order - 2
        logs[these] = np.log10(model.prob(spelled.code[these] & mask(order), order))
    return np.maximum(np.add.reduceat(logs, first), -300.0)[1:]


def read_chunks(docs: DataFrame) -> DataFrame:
    """The rows and tokens of ``docs``, one row for some ``CHUNK_CHARS`` characters of text.

    ``words`` are the sorted hashes of the different tokens, ``names`` the words themselves in that order,
    without the text's end, and ``tokens`` are places in ``words``.
    """
    def joined(number: int, parts: list) -> pd.DataFrame:
        ids, held_out, sizes, tokens, hashes, names = zip(*parts)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        _, first = np.unique(np.concatenate(hashes), return_index=True)
        found = [name for block in names for name in block]
        return pd.DataFrame({
            "chunk": [number], "doc_id": [sum(ids, [])], "held_out": [sum(held_out, [])],
            "sizes": [np.concatenate(sizes)], "words": [words], "names": " ".join([found[k] for k in first]),
            "tokens": [places.astype(np.int32)]})

    def read(batches):
        number = TaskContext.get().partitionId() << 32
        parts, chars = [], 0
        for batch in batches:
            ids, held_out, at = batch["doc_id"].to_list(), batch["held_out"].to_list(), 0
            for texts in text_blocks(batch["text"]):
                block = Block(texts)
                words = block.words(fold_case=True)
                hashes, n = words.hash.view(np.int64), block.per_text(words.doc)
                own, first = np.unique(hashes, return_index=True)
                text = "\n".join(texts)
                names = [text[i:j] for i, j in zip(words.start[first].tolist(), words.end[first].tolist())]
                to = at + len(texts)
                parts.append((ids[at:to], held_out[at:to], n + 1, np.insert(hashes, np.cumsum(n), END), own, names))
                at, chars = to, chars + len(block.points)
                if chars >= CHUNK_CHARS:
                    yield joined(number, parts)
                    parts, chars, number = [], 0, number + 1
        if parts:
            yield joined(number, parts)

    return docs.mapInPandas(read, "chunk long, doc_id array<string>, held_out array<boolean>, sizes array<int>, "
                                  "words array<long>, names string, tokens array<int>")


def trained(chunk) -> np.ndarray:
    """True for the tokens of a chunk's texts that are not held out."""
    return np.repeat([held_out is not None and not held_out for held_out in chunk.held_out], chunk.sizes)


def count_words(chunks: DataFrame) -> DataFrame:
    """How often each token, by its hash, occurs in all texts that are not held out."""
    def count(batches):
        for batch in batches:
            for chunk in batch.itertuples():
                n = np.bincount(chunk.tokens[trained(chunk)], minlength=len(chunk.words))
                yield pd.DataFrame({"word": chunk.words[n > 0], "n": n[n > 0]})

    return (chunks.select("held_out", "sizes", "words", "tokens").mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Pairs:
    """Different pairs of neighbouring tokens, in the order in which they are dealt to tasks.

    Pairs of one task that end in one of the commonest words come first; ``common`` are the places of these words.
    """

    context: np.ndarray
    word: np.ndarray
    task: np.ndarray
    common: np.ndarray
    is_common: np.ndarray
    of: np.ndarray


def shares(counts: np.ndarray, tasks: int) -> np.ndarray:
    """Over how many tasks restaurants with so many customers are spread."""
    return np.clip(np.ceil(counts / TASK_CUSTOMERS), 1, tasks).astype(np.int64)


def deal(words: np.ndarray, tokens: np.ndarray, restaurant: WordRestaurant, tasks: int) -> Pairs:
    """The pairs of a chunk; ``of`` gives the pair that ends at each token.

    All followers of a word go to one task, but those of very common words are spread by their hash.
    """
    before = np.concatenate((np.searchsorted(words, [END]), tokens[:-1]))
    pairs, of = np.unique(before * len(words) + tokens, return_inverse=True)
    context, word = np.divmod(pairs, len(words))
    scrambled = mix(words.view(np.uint64))
    spread = shares(restaurant.count(words), tasks)
    task = ((scrambled % np.uint64(tasks)).astype(np.int64)[context]
            + (scrambled >> np.uint64(32)).astype(np.int64)[word] % spread[context]) % tasks
    at, is_common = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    if len(restaurant.words):
        at, is_common = look_up(restaurant.words, words)
    order = np.argsort(2 * task + ~is_common[word], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    context, word = context[order], word[order]
    return Pairs(context, word, task[order], at[word], is_common[word], place[of])


def seat_pairs(context: np.ndarray, word: np.ndarray, customers: np.ndarray, restaurant: WordRestaurant,
               tasks: int, rng: np.random.Generator) -> np.ndarray:
    """Mean number of tables that each pair's customers take in the restaurant of ``context``.

    The parent's probabilities are the words' shares of all tokens.  A restaurant that is spread over
    tasks has as many tables in each of them.
    """
    tables = (customers > 0).astype(np.float64)
    several = np.flatnonzero(customers > 1)
    names, of = np.unique(context, return_inverse=True)
    spread = shares(restaurant.count(names), tasks)
    parent = restaurant.count(word[several]) / max(1, restaurant.tokens)
    mean = tables.copy()
    mean[several] = 0
    for k in range(PAIR_BURN_IN + PAIR_SWEEPS):
        size = np.bincount(of, tables) * spread
        pull = (STRENGTH + PAIR_DISCOUNT * size[of[several]]) * parent
        tables[several] = sample_tables(customers[several], pull, PAIR_DISCOUNT, rng)
        if k >= PAIR_BURN_IN:
            mean[several] += tables[several] / PAIR_SWEEPS
    return mean


def seat(chunks: DataFrame, restaurant: WordRestaurant, tasks: int) -> DataFrame:
    """Seat the followers of all words of the texts that are not held out.

    Returns a row for each chunk and task: ``own`` holds the customers of the chunk's pairs, less the
    discounts of their tables, and ``words`` the rare contexts.  Rows without a chunk hold, for ``words``,
    the ``customers`` that they send to the word restaurant and the ``tables`` in their own.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(restaurant)

    def ask(batches):
        for batch in batches:
            for chunk in batch.itertuples():
                pairs = deal(chunk.words, chunk.tokens, shared.value, tasks)
                n = np.bincount(pairs.of[trained(chunk)], minlength=len(pairs.task)).astype(np.int32)
                cuts = np.flatnonzero(np.diff(pairs.task)) + 1
                commons = np.cumsum(pairs.is_common)[cuts - 1]
                yield pd.DataFrame({
                    "chunk": chunk.chunk, "task": pairs.task[np.concatenate(([0], cuts))],
                    "context": np.split(chunk.words[pairs.context], cuts), "n": np.split(n, cuts),
                    "common": np.split(pairs.common[pairs.is_common].astype(np.int32), commons),
                    "rare": np.split(chunk.words[pairs.word[~pairs.is_common]], cuts - commons)})

    def answer(key: tuple[int, ...], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        context, n = (np.concatenate(rows[name].to_numpy()) for name in ("context", "n"))
        word = np.concatenate([part for common, rare in zip(rows["common"], rows["rare"])
                               for part in (shared.value.words[common], rare)])
        keys, pair = np.unique(mix(context.view(np.uint64) + mix(word.view(np.uint64))), return_inverse=True)
        first = np.empty(len(keys), np.int64)
        first[pair] = np.arange(len(pair))
        customers = np.bincount(pair, n)
        context, word = context[first], word[first]
        tables = seat_pairs(context, word, customers, shared.value, tasks, np.random.default_rng(int(key[0])))
        own = (customers - PAIR_DISCOUNT * tables).astype(np.float32)[pair]
        (followers, f), (contexts, c) = (np.unique(x[customers > 0], return_inverse=True) for x in (word, context))
        some = tables[customers > 0]
        chunks_asking, nothing = len(rows), np.zeros(0)
        return pd.DataFrame({
            "chunk": [*rows["chunk"], -1], "task": key[0],
            "own": [*np.split(own, np.cumsum(rows["n"].map(len))[:-1]), nothing],
            "words": [*map(shared.value.rare, rows["context"]), np.concatenate((followers, contexts))],
            "customers": [nothing] * chunks_asking + [np.concatenate((np.bincount(f, some), np.zeros(len(contexts))))],
            "tables": [nothing] * chunks_asking + [np.concatenate((np.zeros(len(followers)), np.bincount(c, some)))]})

    return (chunks.select("chunk", "held_out", "sizes", "words", "tokens")
            .mapInPandas(ask, "chunk long, task int, context array<long>, n array<int>, common array<int>, "
                              "rare array<long>")
            .groupBy("task").applyInPandas(answer, "chunk long, task int, own array<float>, words array<long>, "
                                                   "customers array<double>, tables array<double>"))


def add_up(chunks: DataFrame, answers: DataFrame, tasks: int, restaurant: WordRestaurant, parent: WordRestaurant,
           common: np.ndarray, alphabet: np.ndarray, model: BackoffModel) -> DataFrame:
    """Scores of all texts, from what the restaurants answered to their chunks.

    ``common`` and the rows of ``answers`` with a word hold how often words occur, their customers and their tables.
    ``restaurant`` is the one by which pairs were dealt, ``parent`` has the customers sent by the pairs' tables.
    """
    norm = float(np.log10(restaurant.tokens + SMOOTHING * (restaurant.tables + 1)))
    shared = chunks.sparkSession.sparkContext.broadcast((restaurant, parent, common, alphabet, model))

    def add(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        restaurant, parent, common, alphabet, model = shared.value
        chunk = texts.iloc[0]
        words, tokens = chunk["words"], chunk["tokens"]
        own = np.concatenate(answers[answers["task"] >= 0].sort_values("task")["own"].to_numpy())
        facts = np.zeros((3, len(words)))
        if len(restaurant.words):
            at, known = look_up(restaurant.words, words)
            facts[:, known] = common[:, at[known]]
        rare = answers[answers["task"] < 0]
        facts[:, np.searchsorted(words, rare["word"])] = rare[["n", "customers", "tables"]].to_numpy(np.float64).T
        n, customers, tables = facts
        pairs = deal(words, tokens, restaurant, tasks)
        spelling = spell(chunk["names"], alphabet, model)
        spelling = np.insert(spelling[:-1], np.searchsorted(words, END), spelling[-1])
        base = parent.mix(customers, 10 ** spelling)
        passed_on = (STRENGTH + PAIR_DISCOUNT * tables)[pairs.context] * base[pairs.word]
        logs = np.log10((own + passed_on) / (STRENGTH + n[pairs.context]))
        first = np.cumsum(chunk["sizes"]) - chunk["sizes"]
        return pd.DataFrame({
            "doc_id": chunk["doc_id"], "held_out": chunk["held_out"], "n_tokens": chunk["sizes"],
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[tokens], first),
            "base_score": np.add.reduceat(np.log10(n + SMOOTHING)[tokens], first) - chunk["sizes"] * norm,
            "score": np.add.reduceat(logs[pairs.of], first)})

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        add, "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (log10 probability under smoothed word counts) and score (the model's).
    Null texts are empty: they hold one token, the end.  Without any training
    row nothing is known and all characters are equally likely.

    Words beyond the ``FREQUENT_WORDS`` commonest are joined with their counts;
    the commonest are broadcast, so no word can fill a partition.
    """
    id_type = docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", held_out.alias("held_out"))
    chunks = stored(read_chunks(docs), "chunks", rows_per_file=2)
    tasks = 1 + chunks.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0))).first()[0] // TASK_CUSTOMERS
    counts = stored(count_words(chunks), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("distinct"),
                       F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0)).alias("ends")).first()
    train_tokens, vocabulary, ends = total
    commonest = lambda table: (table.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
                               .toPandas().sort_values("word"))
    frequent = commonest(counts)
    restaurant = WordRestaurant(train_tokens, vocabulary, ends, 0.0,
                                frequent["word"].to_numpy(), frequent["n"].to_numpy(np.float64))
    alphabet, model = train(docs.where("not held_out"))

    seated = stored(seat(chunks, restaurant, tasks), "word-pairs")
    none = F.lit(0.0)
    words = stored(
        seated.where("chunk < 0").select(F.explode(F.arrays_zip("words", "customers", "tables")).alias("w"))
        .select(F.col("w.words").alias("word"), F.lit(0).cast("long").alias("n"), "w.customers", "w.tables")
        .unionByName(counts.select("word", "n", none.alias("customers"), none.alias("tables")))
        .groupBy("word").agg(*(F.sum(name).alias(name) for name in ("n", "customers", "tables"))), "words")
    sent = words.agg(F.coalesce(F.sum("customers"), none).alias("all"),
                     *(F.count_if(F.round("customers") == k).alias(f"n{k}") for k in (1, 2))).first()
    parent = replace(restaurant, tokens=sent["all"],
                     discount=max(0.1, sent["n1"] / max(1, sent["n1"] + 2 * sent["n2"])))
    common = commonest(words)[["n", "customers", "tables"]].to_numpy(np.float64).T
    asked = seated.where("chunk >= 0")
    nothing = F.lit(0).cast("long")
    answers = (asked.select("chunk", "task", "own", nothing.alias("word"), nothing.alias("n"),
                            none.alias("customers"), none.alias("tables"))
               .unionByName(asked.select("chunk", F.explode("words").alias("word")).join(words, "word", "left")
                            .na.fill(0).withColumns({"task": F.lit(-1), "own": F.array().cast("array<float>")})))
    return add_up(chunks, answers, tasks, restaurant, parent, common, alphabet, model).select(
        F.col("doc_id").cast(id_type), "held_out", "n_tokens", "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a tenth of them, chosen by doc_id, is held out of the training."""
    return score(documents(spark, tables_dir), in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
