"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a sample of each language, found with the
sample's suffix automaton.  The better the sample knows the text's language, the longer the
phrases.  A phrase costs as many bits as it takes to point into the sample, so samples of any size
compare fairly; the language whose phrases cost the least wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallwise.llm.staging import by_batch, corpus_table

#: Bounds of the labelled sample that a language's model is fitted on.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 24_000
#: Letters told apart; rarer ones share a class.
LETTERS = 62
SEGMENT = 256
#: Full tables that a worker keeps, of about nine megabytes each.
TABLES_KEPT = 8
UNDETERMINED = "und"
_NEW = np.int32(1 << 30)


def suffix_automaton(text: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Transitions of the minimal automaton that reads every substring of ``text``, and suffix links; state 0 starts."""
    edges, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at >= 0:
            to = edges[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and edges[at].get(c) == to:
                    edges[at][c] = twin
                    at = link[at]
        last = new
    return edges, link


@dataclass
class LanguageModel:
    """Automata, and how characters map to their letters.

    An automaton is kept as its transitions alone, under a megabyte each, so that hundreds of languages
    fit in a worker.  Parsing spreads them out to a full table, of which a few are kept.
    """
    languages: list[str]
    classes: np.ndarray  # code point -> letter class; 0 stands for anything that is no letter
    automata: list[tuple[int, np.ndarray, np.ndarray]]  # number of states, state offset + class, next state offset
    cost: np.ndarray     # bits that a phrase of each language takes
    spread: dict[int, np.ndarray] = field(default_factory=dict)

    def table(self, k: int) -> np.ndarray:
        """State offset + class -> next state offset of a language, with _NEW set where a phrase begins."""
        if k in self.spread:
            return self.spread[k]
        width = LETTERS + 2
        states, at, to = self.automata[k]
        start = np.zeros(width, np.int32)
        start[at[at < width]] = to[at < width]
        table = np.tile(start | _NEW, states)  # an unknown letter is a phrase of its own
        table[at] = to
        table[width - 1::width] = 0
        if len(self.spread) < TABLES_KEPT:
            self.spread[k] = table
        return table

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language, and the number of letters and word ends read.

        Texts are parsed in segments of equal length side by side, one numpy step per character.  A phrase
        ends where its segment does, in every language alike.
        """
        width = LETTERS + 2
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.classes[points]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        keep = letters > 0  # of characters between words, the first counts as word end
        keep[1:] |= (letters[:-1] > 0) & (owner[1:] == owner[:-1])
        letters, owner = letters[keep], owner[keep]
        sizes = np.bincount(owner, minlength=len(texts))
        n_rows = -(-sizes // SEGMENT)
        row_of = np.repeat(np.cumsum(n_rows) - n_rows, sizes)
        inside = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid = np.full((SEGMENT, n_rows.sum()), width - 1, np.int32)  # the last class pads short segments
        grid[inside % SEGMENT, row_of + inside // SEGMENT] = letters
        text_of = np.repeat(np.arange(len(texts)), n_rows)
        counts = np.zeros((len(self.languages), len(texts)))
        for k in range(len(self.languages)):
            table = self.table(k)
            state, begun = np.zeros(grid.shape[1], np.int32), np.zeros(grid.shape[1], np.int32)
            for column in grid:
                state = table.take(state + column)
                begun += state >> 30
                state &= _NEW - 1
            counts[k] = np.bincount(text_of, weights=begun + 1, minlength=len(texts))
        return counts, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; the score is the winner's lead over the runner-up, from 0 to 1."""
        texts = [t or "" for t in texts]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        counts, sizes = self.phrases(texts)
        need = counts * self.cost[:, None]
        best = need.argmin(0)
        rank = np.sort(need, 0)
        lead = 1 - rank[0] / np.maximum(rank[1], 1) if len(self.languages) > 1 else np.ones(len(texts))
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool) & (sizes > 0)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, np.clip(np.nan_to_num(lead), 0, 1), 0.0).tolist())


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """A model from some texts per language, each language's automaton built on all of its own."""
    languages = sorted(k for k, texts in samples.items() if any(c.isalpha() for t in texts for c in t))
    joined = {k: " ".join(t.lower() for t in samples[k]) for k in languages}
    shares: dict[str, float] = {}
    for text in joined.values():  # in shares of each language, so that a small sample's letters count as well
        letters, n = np.unique(np.array([c for c in text if c.isalpha()]), return_counts=True)
        for c, x in zip(letters.tolist(), (n / n.sum()).tolist()):
            shares[c] = shares.get(c, 0) + x
    common = sorted(shares, key=lambda c: (-shares[c], c))[:LETTERS - 1]
    classes = np.zeros(0x110000, np.uint8)
    classes[[i for i in range(0x110000) if chr(i).isalpha()]] = LETTERS
    for k, c in enumerate(common, 1):
        classes[[ord(x) for x in (c, c.upper()) if len(x) == 1]] = k
    width = LETTERS + 2
    model = LanguageModel(languages, classes, [], np.ones(len(languages)))
    for k, text in enumerate(joined.values()):
        read = classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = read > 0
        keep[1:] |= read[:-1] > 0
        read = read[keep]
        edges, _ = suffix_automaton(read.tolist())
        at = np.array([state * width + c for state, out in enumerate(edges) for c in out], np.int32)
        to = np.array([to * width for out in edges for to in out.values()], np.int32)
        model.automata.append((len(edges), at, to))
        model.cost[k] = np.log2(len(read) + width)  # a place in the sample, or a letter that is not there
    return model


def even_parts(texts: list[str], chars: int) -> list[str]:
    """Beginnings of the texts, ``chars`` characters in all: equally long but for shorter texts, whose share goes to the others."""
    parts = []
    for k, text in enumerate(sorted(texts, key=len)):
        parts.append(text[:chars // (len(texts) - k)])
        chars -= len(parts[-1])
    return parts


def labelled_samples(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     per_language: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Parts of up to ``per_language`` different texts of each language, chosen by hash, with ``chars`` characters in all.

    One pass estimates how many different texts each language has; a second reads only texts whose hash falls
    below a bound that lets about twice the wanted number through, each cut to eight times its even share.
    Copies share a hash and are merged before they are collected, so the driver receives at most
    sixteen times ``chars`` of each language, and less than that of those with many texts.
    """
    draw = F.xxhash64(F.col(text_col), F.lit("sample"))
    labelled = (docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
                .select(F.col(lang_col).alias("k"), draw.alias("draw"), F.col(text_col).alias("t")))
    counts = {r[0]: r[1] for r in labelled.groupBy("k").agg(F.approx_count_distinct("draw")).collect()}
    bounds = [(k, min((2 * per_language << 64) // max(n, 1), (1 << 64) - 1) - (1 << 63), min(chars, 8 * chars // min(max(n, 1), per_language)))
              for k, n in counts.items()]
    wanted = docs.sparkSession.createDataFrame(bounds, "k string, bound long, cut int")  # one row a language, which the driver holds anyway
    rows = labelled.join(F.broadcast(wanted), "k").where("draw <= bound").select("k", "draw", F.left("t", "cut").alias("t")).distinct().collect()
    texts: dict[str, dict[str, None]] = {k: {} for k in counts}
    for r in sorted(rows, key=lambda r: (r["draw"], r["t"])):
        if len(texts[r["k"]]) < per_language:
            texts[r["k"]][r["t"]] = None
    return {k: even_parts(list(own), chars) for k, own in texts.items()}


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of every whole text and its score; columns of these names are replaced.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under a megabyte a language
    rest = [c for c in docs.columns if c not in (lang_col, score_col)]
    text_at = rest.index(text_col)

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, scores = shared.value.predict(batch.column(text_at).to_pylist())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=[*rest, lang_col, score_col])

    slim = docs.select(*[f"`{c}`" for c in rest])
    return slim.mapInArrow(by_batch(label, text_at), StructType(slim.schema.fields[:]).add(lang_col, "string").add(score_col, "double"))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids that models never learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents outside the held-out fifth."""
    return fit(labelled_samples(docs.where(~held_out())))


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every text of ``documents``."""
    docs = corpus_table(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
