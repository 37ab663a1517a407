"""Each corpus operator against a plain version of itself, on small made-up rows and on the small tables."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha1, sha256

import pytest
import xxhash

from conftest import data_dir
from stallwise.llm import bpe, chat, exact, language, licenses, mixing, quality, simhash, suffixes, warc
from stallwise.llm.staging import corpus_table, staging_path

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up rows: nulls, blanks, controls, ties, copies, and one long text.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "A b a b a b, a b a b"), (5, "A b a b a b, a b a b"), (6, "Σίσυφος ΟΔΟΣ \x1c\x85x y z"),
       (7, "aaaa aaaaaaaaaaa aaa " * 30), (8, "don't we'll I'm 123 <|endoftext|>!!! ünïcödé é İ 漢字 🙂"), (9, "x" * 30_000), (10, None),
       (11, "one line\none line\n\none line\r\ntwo " * 9), (12, "Released under the MIT License. mit-license"), (13, "no three")]


def rows(df, key):
    found = {r[key]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and the rows of the small tables, with an unused column of a clashing name."""
    table = [(r.doc_id + 100, r.text) for r in corpus_table(spark, data_dir("odd"), "documents").select("doc_id", "text").limit(250).collect()]
    return [*ODD, *table]


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, size string").repartition(5)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def test_exact_groups(spark, docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[t or ""].append(i)
    found = rows(exact.group_copies(frame(spark, docs)), "doc_id")
    assert len(found) == len(docs)
    for i, t in docs:
        own, r = groups[t or ""], found[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(own), len(own), max(own) == i, sha256((t or "").encode()).hexdigest())
    kept = exact.drop_copies(frame(spark, docs))
    assert kept.columns == ["doc_id", "text", "size"]
    assert {(r.doc_id, r.text, r.size) for r in kept.collect()} == {(i, t, "x") for i, t in docs if max(groups[t or ""]) == i}
    assert exact.group_copies(empty(spark)).count() == 0


def test_one_of_repeated_rows_is_kept(spark):
    table = spark.createDataFrame([(3, "a"), (3, "a"), (1, "a"), (5, "b"), (5, "c"), (None, "d"), (None, "d")], "doc_id long, text string")
    kept = Counter(r.keep_id for r in exact.group_copies(table).collect() if r.kept)
    assert kept == {3: 1, 5: 2, None: 1}


def test_text_measures(spark, docs):
    found = rows(quality.text_measures(frame(spark, docs)), "doc_id")
    for i, t in docs:
        t = t or ""
        words, seen = SPACE.findall(t), Counter()
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        n = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if n[g] > 1 for j in range(3)}
        dup = 0
        for line in t.split("\n"):
            if SPACE.search(line):
                dup += seen[line] > 0
                seen[line] += 1
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), dup, len(covered)), (i, t[:50])


def test_quality_agrees_with_labels(spark):
    """Rules never see the labels, yet judge most labelled documents as labelled."""
    root = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in corpus_table(spark, root, "labels").collect()}
    judged = [r for r in quality.quality_rules_job(spark, root).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in judged if labels[r.doc_id] == 1]
    bad = [r.kept for r in judged if labels[r.doc_id] == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.4


def test_quality_of_nothing(spark):
    assert quality.judge(empty(spark)).count() == 0


def test_repeats_removed_as_by_brute_force(spark, docs):
    docs = docs + [(5000, "start " + docs[40][1][:500] + " middle " + (docs[60][1] or "")[50:900])]
    found = rows(suffixes.remove_repeats(frame(spark, docs)), "doc_id")
    seen, removed = set(), 0
    for i, t in sorted(docs):
        raw = (t or "").encode()
        lost = bytearray(len(raw))
        for k in range(len(raw) - 99):
            s = raw[k:k + 100]
            if s in seen:
                lost[k:k + 100] = b"\1" * 100
            seen.add(s)
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), sum(lost), len(re.findall(b"\1+", lost))), i
        assert r.kept == bytes(b for b, gone in zip(raw, lost) if not gone)
        removed += sum(lost)
    assert removed > 10_000
    assert suffixes.remove_repeats(empty(spark)).count() == 0


def test_repeats_in_rows_of_one_id(spark):
    """Of a row given twice one copy keeps its text; rows of one id with different texts keep theirs."""
    text = lambda k: " ".join(f"{k} word {i * k}" for i in range(60))
    given = [(1, text(3)), (2, text(5)), (2, text(5)), (3, text(7)), (3, text(11)), (None, text(13)), (None, text(13)), (4, text(5))]
    found = suffixes.remove_repeats(spark.createDataFrame(given, "doc_id long, text string").repartition(3)).collect()
    kept = Counter((r.doc_id, r.kept.decode()) for r in found)
    assert kept == Counter([(1, text(3)), (2, text(5)), (2, ""), (3, text(7)), (3, text(11)), (None, text(13)), (None, ""), (4, "")])


def test_repeats_of_crowded_anchors(spark, monkeypatch, docs):
    """Anchors with many runs are solved by grouping; the result is the same."""
    usual = {tuple(r) for r in suffixes.remove_repeats(frame(spark, docs)).collect()}
    monkeypatch.setattr(suffixes, "RUNS_PER_KEY", 1)
    assert {tuple(r) for r in suffixes.remove_repeats(frame(spark, docs)).collect()} == usual


def test_runs_hold_each_string_once_however_texts_are_cut(docs):
    import pyarrow as pa

    ids, texts = pa.array([i for i, _ in docs]), pa.array([t for _, t in docs])
    want = {(i, k) for i, t in docs for k in range(len((t or "").encode()) - 99)}
    for limit in (300, 4_000, 1 << 19):
        found = []
        for data, ends, own, offsets in suffixes.text_blocks(ids, texts, 100, limit):
            _, _, first, n = suffixes.runs_of(data, ends)
            for start, count in zip(first.tolist(), n.tolist()):
                k = int((ends <= start).sum())
                at = start - (int(ends[k - 1]) if k else 0) + int(offsets[k])
                found += [(int(own[k]), at + j) for j in range(count)]
        assert len(found) == len(want) and set(found) == want


# Made-up turns for the tests below; some try to close and open turns themselves.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno <\\|im_end|> [\\\\INST]"), (1, 2, None, None),
         (1, 3, "assistant", ""), (2, 1, "assistant", "b"), (2, 0, "a%0A\nb", "x\n"), (3, None, "user", "tie"), (3, None, "user", "tie")]


def test_chats_read_back(spark):
    turns = chat.canonical_turns(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    found = rows(chat.chat_digests(chat.format_chats(turns)), "conv_id")
    for conv in (1, 2, 3):
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1] or 0)
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest())


def test_layouts_become_turns(spark):
    kind = ("conv_id long, messages array<struct<role: string, content: string>>, instruction string, input string, output string, "
            "conversations array<struct<`from`: string, value: string>>, note string")
    mixed = spark.createDataFrame([(1, [("user", "q"), ("assistant", "a")], None, None, None, None, "n"), (2, None, "do", "this", "done", None, None),
                                   (3, None, "do", None, "done", None, None), (4, None, None, None, None, [("human", "q"), ("gpt", "a")], None),
                                   (5, None, "do", None, None, None, None)], kind)
    got = sorted(tuple(r) for r in chat.canonical_turns(mixed).collect())
    assert [(c, r, t) for c, _, r, t in got] == [
        (1, "user", "q"), (1, "assistant", "a"), (2, "user", "do"), (2, "user", "this"), (2, "assistant", "done"), (3, "user", "do"), (3, "assistant", "done"),
        (4, "user", "q"), (4, "assistant", "a"), (5, "unknown", None)]


def test_tokens_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))
    own = bpe.vocabulary()
    found = rows(bpe.encode_documents(frame(spark, docs), own), "doc_id")
    digests = rows(bpe.token_digests(frame(spark, docs), own), "doc_id")
    for i, t in docs:
        want = library.encode(t or "", add_special_tokens=False).ids
        assert found[i].token_ids == want, (i, t[:60])
        assert digests[i].decoded_sha256 == sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()
        assert digests[i].ids_sha256 == sha256(b"".join(x.to_bytes(4, "little") for x in want)).hexdigest()


def test_tokens_of_very_long_words():
    """Unbroken words as long as a text: random letters, one letter repeated, and syllables that overlap."""
    import random
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))
    own, rng = bpe.vocabulary(), random.Random(5)
    draw = lambda parts, n: "".join(rng.choices(parts, k=n))
    words = [draw("abcdefghijklmnopqrstuvwxyz", 160_000), "a" * 5_001, "ab" * 3_000 + "a", draw(["an", "ana", "na", "a", "n"], 4_000),
             draw("etaoinshrdlué文", 9_000), draw(["the", "ing", "tion", "er"], 3_000), "=" * 1_999, "x" * bpe.LONG_WORD]
    for word in words:
        assert own.encode(f"so {word} it is") == library.encode(f"so {word} it is", add_special_tokens=False).ids, word[:20]


def test_licenses(spark, docs):
    found = rows(licenses.find_licenses(frame(spark, docs)), "doc_id")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, t in docs:
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        r, places = found[i], [k for k, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))
    assert found[12].labels == "mit,mit-notice"


def test_license_templates():
    template = licenses.compile_template("x", "you may <<optional>>freely<</optional>> copy <<any 2>> works")
    accepts = lambda text: template.end_from(licenses.words_of(text), 0)
    assert [accepts(t) for t in ("You may copy works", "you may FREELY copy these fine works!", "you may copy all these fine works", "you can copy works")] == [4, 7, None, None]


LICENSE_TEXTS = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-3-text": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1.
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "zlib-text": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from
the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you
wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may
not be removed or altered from any source distribution.""",
}


def test_whole_license_texts():
    """Only whole and unchanged wordings count as licence texts."""
    automata = [licenses.compile_template(*x) for x in licenses.TEMPLATES.items()]
    found = lambda text: (lambda r: (r["labels"], r["score"]))(licenses.scan(licenses.words_of(text), automata))
    for label, text in LICENSE_TEXTS.items():
        assert found(f"Copyright (c) A. Nyone\n\n{text}\n\nint main()") == (label, 1.0)
        words = text.split()
        for k in (len(words) - 1, len(words) - 20, 5):  # cut, and altered in one word
            assert found(" ".join(words[:k])) == found(" ".join([*words[:k], "gladly", *words[k:]])) == ("", 0.0), (label, k)
    isc, bsd = LICENSE_TEXTS["isc-text"], LICENSE_TEXTS["bsd-3-text"]
    assert found(isc.replace('"AS IS" AND THE AUTHOR DISCLAIMS', "“AS IS” AND THE AUTHORS DISCLAIM")) == ("isc-text", 1.0)
    assert found(isc.replace("DISCLAIMS", "GIVES")) == found(isc.replace("DISCLAIMS ", "")) == ("", 0.0)
    assert found(bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE IS"):]) == ("bsd-2-text", 1.0)


def test_mix_follows_targets(spark):
    import random

    draw = random.Random(5)
    sizes = [(i, draw.choice(["a", "b", "b", "b", "c", None, "é", "z"]), draw.choice([0, 1, 30, 400, 3000])) for i in range(3000)]
    sized = spark.createDataFrame(sizes, "id long, source string, size long")
    mixed, sources = mixing.mix(sized, block_words=100)
    by = {r.source: r for r in sources.collect()}
    total, names = sum(s for _, _, s in sizes), sorted({s for _, s, _ in sizes if s}) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    size = {s: sum(n for _, x, n in sizes if x == s) for s in names}
    target, free = dict.fromkeys(names, 0.0), set(names)
    while (left := 1.5 * total - sum(target.values())) > 1e-6:
        for s in list(free):
            target[s] += left * weight[s] / sum(weight[x] for x in free)
        free -= {s for s in free if target[s] >= 2 * size[s]}
        target = {s: min(t, 2 * size[s]) for s, t in target.items()}
    assert all(abs(by[s].target - target[s]) < 1e-3 for s in names)
    pieces = mixed.collect()
    taken, source_of, docs = Counter(), {i: s for i, s, _ in sizes}, Counter()
    for p in pieces:
        taken[source_of[p.id]] += p.words
        docs[p.id] += p.words
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert all(docs[i] <= 2 * n for i, _, n in sizes)
    head = sorted(pieces, key=lambda p: p.slot)[:len(pieces) // 5]  # every stretch has the right shares
    shares = Counter()
    for p in head:
        shares[source_of[p.id]] += p.words
    assert all(abs(shares[s] / sum(shares.values()) - target[s] / sum(target.values())) < 0.02 for s in names)


def test_mix_of_documents(spark):
    table = spark.createDataFrame([(1, "a b c", "s", 1), (2, None, "s", 2), (3, "d e", None, 3)], "doc_id long, text string, source string, size long")
    got = mixing.take_documents(table)
    assert got.columns == table.columns
    assert {r.doc_id for r in got.collect()} <= {1, 3}
    assert mixing.take_documents(empty(spark)).count() == 0


def test_mix_counts_a_document_without_id(spark, tmp_path):
    table = spark.createDataFrame([(1, "a b c", "s"), (None, "d e f g", "s")], "doc_id long, text string, source string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in mixing.source_mix_job(spark, str(tmp_path)).collect()}
    assert found[None].taken >= 4 and abs(found[1].taken + found[None].taken - found[1].target) <= 1


def test_mix_takes_no_row_more_than_twice(spark, tmp_path):
    """Rows that share an id, or have none, have totals of their own."""
    table = spark.createDataFrame([(1, "a b c d", "s"), (1, "a b c d", "s"), (1, "x y", "s"), (None, "a b c", "s"), (None, "d e f g", "s")],
                                  "doc_id long, text string, source string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.source_mix_job(spark, str(tmp_path)).collect()
    assert len(found) == 5 and all(r.taken <= 2 * r.size for r in found)
    assert abs(sum(r.taken for r in found) - found[0].target) <= 1


def test_hundreds_of_languages_fit(spark):
    """Made-up languages of random words: the model stays small and still tells them apart."""
    import pickle
    import random

    draw = random.Random(5)
    words = {f"l{k:03}": ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(300)] for k in range(200)}
    model = language.fit({k: [" ".join(draw.choices(w, k=700))] for k, w in words.items()})
    assert len(pickle.dumps(model)) < 60_000_000
    tried = ["l003", "l120", "l199"]
    assert model.predict([" ".join(draw.choices(words[k], k=60)) for k in tried])[0] == tried
    assert len(model.spread) == language.TABLES_KEPT


def test_languages_of_held_out_texts(spark):
    root = data_dir("sf0.01")
    truth = {r.doc_id: r for r in corpus_table(spark, root, "documents").collect()}
    held = [r for r in language.language_id_job(spark, root).collect() if r.held_out]
    right = [r.lang_pred == truth[r.doc_id].lang for r in held]
    assert len(held) > 150 and sum(right) / len(right) > 0.97


def test_languages_of_odd_texts(spark):
    model = language.fit({"en": ["the cat and the dog went out " * 50], "de": ["der hund und die katze gingen aus " * 50]})
    table = spark.createDataFrame([(1, None), (2, "12 !"), (3, "und die katze"), (4, "and the dog went"), (5, "")], "doc_id long, text string")
    found = rows(language.identify(table, model), "doc_id")
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "de", "en", "und"]
    assert language.identify(empty(spark), model).count() == 0


def test_languages_with_samples_of_any_size(spark):
    """A language known from one short text takes nothing from the others, nor do these take from a small one."""
    table = [r for r in corpus_table(spark, data_dir("sf0.01"), "documents").where("length(text) > 0 and lang is not null").orderBy("doc_id").collect()]
    samples, tried = defaultdict(list), table[1::2]
    for r in table[::2]:
        samples[r.lang].append(r.text[:400])
    samples = {k: texts[:50] for k, texts in samples.items()}
    for small in ({"xx": ["Hello"]}, {"de": samples["de"][:2]}):  # "xx" is made up
        found, _ = language.fit({**samples, **small}).predict([r.text for r in tried])
        for k in samples:
            right = [x == k for x, r in zip(found, tried) if r.lang == k]
            assert sum(right) / len(right) > 0.97, (k, small.keys())


def test_language_samples_hold_many_texts(spark):
    """Neither a long text nor copies fill a language's sample."""
    texts = ["so so so " * 5000, *["one text given many times " * 40] * 300, *[f"text {i} of its own " * 40 for i in range(300)]]  # made up
    table = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(-1, "ein Text", "de"), (-2, "so " * 20_000, "de")], "doc_id long, text string, lang string")
    samples = language.labelled_samples(table, chars=6400)
    assert len(samples["en"]) == len(set(samples["en"])) == 64 and {len(t) for t in samples["en"]} == {100}
    assert samples["de"] == ["ein Text", ("so " * 20_000)[:6392]]


def test_automaton_reads_all_substrings():
    text = [1, 2, 1, 1, 2, 2, 1, 2, 1, 3, 1, 1, 2]
    edges, _ = language.suffix_automaton(text)
    words = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    reached = {(): 0}
    todo = [()]
    while todo:
        w = todo.pop()
        for c, to in edges[reached[w]].items():
            reached[(*w, c)] = to
            todo.append((*w, c))
    assert set(reached) == words


def test_archives_read_back(spark):
    from base64 import b32encode

    pages = [(i, f"http://x/{i}", t) for i, t in [*ODD, (None, "no id"), (90, "<p>WARC/1.1\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n")]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for least in (0, 20):
        path = staging_path(spark, "archives")
        warc.write_archives(table, path, least)
        found = rows(warc.read_archives(spark, path, payloads=True), "page_id")
        groups = defaultdict(list)
        for i, _, t in pages:
            groups[t or ""].append(i)
        for i, url, t in pages:
            raw, r = (t or "").encode(), found[i]
            original = max(groups[t or ""]) if len(raw) >= least else i
            assert (r.payload_bytes, r.payload_digest, r.url) == (len(raw), b32encode(sha1(raw).digest()).decode(), url)
            assert (r.record_type, r.refers_to, r.html) == (("response", None, t or "") if original == i else ("revisit", original, None))


def test_archive_of_pages_without_id(spark):
    path = staging_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([(None, None, "same"), (4, "u", "same"), (None, None, "own"), (None, None, "own")], "page_id long, url string, html string"), path)
    found = Counter((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect())
    assert found == {(4, "response", None): 1, (None, "revisit", 4): 1, (None, "response", None): 2}
    path = staging_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_archives_of_large_pages(spark):
    """Archives are closed by size, and each record of one is a gzip member of its own."""
    import glob
    import random
    import zlib

    draw = random.Random(3)
    pages = [(i, "u", f"{draw.getrandbits(8_000_000 if i % 5 == 0 else 8_000):x}") for i in range(20)]  # up to 2 MB
    path = staging_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path, archive_bytes=1_500_000)
    assert {r.page_id: r.html for r in warc.read_archives(spark, path, payloads=True).collect()} == {i: t for i, _, t in pages}
    kinds = []
    for file in glob.glob(f"{path.removeprefix('file:')}/part-*"):
        with open(file, "rb") as f:
            rest = f.read()
        assert len(rest) < 3_000_000
        while rest:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(rest)
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            kinds.append(re.search(rb"WARC-Type: (\w+)", record)[1].decode())
            rest = member.unused_data
    assert kinds.count("response") == 20 and kinds.count("warcinfo") >= 3


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_as_by_brute_force(spark, docs):
    text = next(t for _, t in docs[60:] if t and len(t) > 4000)
    near = [(6000 + k, text[:-20 * k - 1]) for k in range(40)]
    docs = docs + near
    found = rows(simhash.near_duplicates(frame(spark, docs)), "doc_id")
    fp = {i: plain_fingerprint(t) for i, t in docs}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == fp
    root = {i: i for i in fp}
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(fp)
    for a in ids:
        for b in ids:
            if a < b and (fp[a] ^ fp[b]).bit_count() <= 4 and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    assert {i: r.component_id for i, r in found.items()} == {i: top(i) for i in ids}
    kept = simhash.drop_near_duplicates(frame(spark, docs))
    assert {r.doc_id for r in kept.collect()} == {i for i in ids if top(i) == i} and kept.columns == ["doc_id", "text", "size"]


def test_close_fingerprints_share_a_cell(spark):
    """Random fingerprints with planted neighbours at every distance, in tight groups and in parts of cells."""
    import random

    draw = random.Random(3)
    fps = {draw.getrandbits(64) for _ in range(300)}
    for f in list(fps)[:150]:
        for k in range(1, 7):
            fps.add(f ^ sum(1 << b for b in draw.sample(range(64), k)))
    base = draw.getrandbits(64)
    fps |= {base ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(20, 32)}
    fps = sorted(fps)
    root = list(range(len(fps)))
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in range(len(fps)):
        for b in range(a):
            if (fps[a] ^ fps[b]).bit_count() <= 4:
                root[max(top(a), top(b))] = min(top(a), top(b))
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    at = {f: i for i, f in enumerate(signed)}
    table = spark.createDataFrame([(f,) for f in signed], "fp long").repartition(4)
    for limit in (50_000, 10):
        own = list(range(len(fps)))
        def find(i):
            while own[i] != i:
                i = own[i]
            return i
        for r in simhash.near_links(table, cell_limit=limit).collect():
            a, b = find(at[r.a]), find(at[r.b])
            own[max(a, b)] = min(a, b)
        assert [find(i) for i in range(len(fps))] == [top(i) for i in range(len(fps))]


def test_stages_keep_columns_of_any_name(spark):
    """Columns called like the operators' own working columns come through every stage unchanged."""
    import corpus_pipeline

    names = ["_gone", "_taken", "_times", "_copy", "_language", "_score", "id", "fp", "digest", "copies", "keep", "_id", "_text", "size"]
    texts = ["the cat and the dog went out " * 9, "a bird sang in the old tree all day long " * 7, None, "12 34"]
    kind = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names)
    nameless = (None, "nobody gave this document an id and yet it stays " * 5, "en", None, *names)
    docs = spark.createDataFrame([*[(i, t, "en", None, *names) for i, t in enumerate(texts * 2)], nameless], kind)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r)[4:] for r in kept.collect()} == {tuple(names)}
        assert nameless in {tuple(r) for r in kept.collect()}
        assert stage(spark, docs.where("false"), "").count() == 0
    assert [c for c in corpus_pipeline.STAGES[-1][1](spark, docs, "").columns if c in names] == names


def test_unlabelled_documents_stay(spark):
    """Without any labelled text, only texts without letters go."""
    import corpus_pipeline

    texts = ["the cat went out", None, "", "12 34!", "漢字", "7 é"]
    docs = spark.createDataFrame([(i, t, None, "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 4, 5]


def test_missing_languages_are_filled_in(spark):
    import corpus_pipeline

    given = [(i, "the cat and the dog went out " * 9, "en") for i in range(8)] + [(10 + i, "der hund und die katze gingen aus " * 9, "de") for i in range(8)]
    docs = spark.createDataFrame([(*r, "web") for r in [*given, (30, "the dog went", None), (31, "die katze und der hund", None), (32, "12", "en")]],
                                 "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {**{i: k for i, _, k in given}, 30: "en", 31: "de"}
