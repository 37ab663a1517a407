"""Find licences in texts: known phrases, and licence wordings given as templates.

A template is the licence's wording with markup: ``<<optional>> ... <</optional>>`` may be missing,
``<<any N>>`` stands for up to N words of the author's choice, ``<<either a b>>`` for one of the words given.  It compiles to an automaton over words
that accepts a text only where all mandatory words follow each other exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stallwise.llm.staging import by_batch, corpus_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_MIT_WARRANTY = """
    THE SOFTWARE IS PROVIDED <<either AS “AS>> <<either IS IS”>>, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
    <<any 20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = "Permission to use, copy, modify, <<optional>>and<</optional>> <<optional>>or<</optional>> distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """
    THE SOFTWARE IS PROVIDED <<either AS “AS>> <<either IS IS”>> AND <<any 20>> <<either DISCLAIMS DISCLAIM>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""
_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <<any 1>> Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. <<any 1>> Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. """
_BSD_ADVERTISING = """
    <<any 1>> All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by <<any 20>> """
_BSD_NAMES = """
    <<any 1>> Neither the name <<any 20>> nor the names of <<any 2>> contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
_BSD_WARRANTY = """
    THIS SOFTWARE IS PROVIDED BY <<any 20>> <<either AS “AS>> <<either IS IS”>> AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
    THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
    <<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
    BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
    SUCH DAMAGE."""

#: Label and wording.  The notices are the short lines that name a licence; the others are licence texts to their last word.
TEMPLATES = {
    "mit-notice": "released under the MIT license",
    "apache-notice": "licensed under the Apache license <<optional>>version <<any 2>><</optional>>",
    "gpl-notice": "licensed under the <<optional>>GNU<</optional>> general public license <<optional>>version <<any 2>><</optional>>",
    "cc-by-nc": "licensed under <<optional>>a<</optional>> <<optional>>creative commons<</optional>> CC BY NC",
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the <<either Software “Software”>>), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        <<optional>>(including the next paragraph)<</optional>> shall be included in all copies or substantial
        portions of the Software.""" + _MIT_WARRANTY,
    "isc-text": _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies." + _ISC_WARRANTY,
    "0bsd-text": _ISC_GRANT + "." + _ISC_WARRANTY,
    "bsd-2-text": _BSD_TERMS + _BSD_WARRANTY,
    "bsd-3-text": _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY,
    "bsd-4-text": _BSD_TERMS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY,
    "zlib-text": """
        This software is provided 'as-is', without any express or implied warranty. In no event will <<any 20>> be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
        for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: <<any 1>> The origin of this software must not be misrepresented; you must not claim that
        you wrote the original software. If you use this software in a product, an <<either acknowledgment acknowledgement>> in the product documentation
        would be appreciated but is not required. <<any 1>> Altered source versions must be plainly marked as such, and must
        not be misrepresented as being the original software. <<any 1>> This notice may not be removed or altered from any
        source distribution.""",
    "unlicense-text": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the public domain. We make
        this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend
        this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this
        software under copyright law.""" + _MIT_WARRANTY,
    "boost-text": """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the <<either Software “Software”>>) to use, reproduce, display, distribute,
        execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to
        whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software and
        this entire statement, including the above license grant, this restriction and the following disclaimer, must be
        included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such
        copies or derivative works are solely in the form of machine-executable object code generated by a source language
        processor. THE SOFTWARE IS PROVIDED <<either AS “AS>> <<either IS IS”>>, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO
        EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY,
        WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
}
_SEPARATORS = bytes(c if chr(c).isdigit() or chr(c).islower() or c >= 0x80 else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().lower().translate(_SEPARATORS).split()


@dataclass(frozen=True)
class Automaton:
    """Word automaton of one template.  State i reads ``steps[i]``: a word, or None for any word."""
    label: str
    steps: tuple[bytes | None, ...]
    jumps: tuple[tuple[int, ...], ...]  # states entered from each state without reading a word
    needed: bytes  # the longest mandatory word; texts without it cannot match

    def open(self, state: int) -> set[int]:
        """``state`` and all states entered from it without reading a word."""
        seen, todo = set(), [state]
        while todo:
            if (s := todo.pop()) not in seen:
                seen.add(s)
                todo += self.jumps[s]
        return seen

    def end_from(self, words: list[bytes], at: int) -> int | None:
        """Where the first match that begins at word ``at`` ends, if there is one."""
        states = self.open(0)
        while len(self.steps) not in states:
            if not states or at == len(words):
                return None
            states = {t for s in states if self.steps[s] in (None, words[at]) for t in self.open(s + 1)}
            at += 1
        return at


def compile_template(label: str, markup: str) -> Automaton:
    steps: list[bytes | None] = []
    jumps: list[list[int]] = [[]]
    begins: list[int] = []
    mandatory: list[bytes] = []

    def read(word: bytes | None) -> None:
        steps.append(word)
        jumps.append([])

    for mark, value, wording in re.findall(r"<<(/?optional|any|either) ?([^>]*)>>|((?:(?!<<).)+)", markup, re.S):
        if mark == "optional":
            begins.append(len(steps))
        elif mark == "/optional":
            jumps[begins.pop()].append(len(steps))
        elif mark == "any":
            first = len(steps)
            for _ in range(int(value)):
                read(None)
            for state in range(first, len(steps)):
                jumps[state].append(len(steps))
        elif mark == "either":
            first = len(steps)
            for word in words_of(value):
                read(word)
                read(b"")  # no text has an empty word: the only way on is the jump to the end
            for state in range(first, len(steps), 2):
                jumps[first].append(state)
                jumps[state + 1].append(len(steps))
        else:
            for word in words_of(wording):
                read(word)
                if not begins:
                    mandatory.append(word)
    return Automaton(label, tuple(steps), tuple(map(tuple, jumps)), max(mandatory, key=len))


def scan(words: list[bytes], automata: list[Automaton], phrases: dict[str, str] = PHRASES) -> dict:
    """Phrases and template matches in one text."""
    joined = b" " + b" ".join(words) + b" "
    places, base, found = [], set(), set()
    for phrase, label in phrases.items():
        sought, word, last = b" " + phrase.encode() + b" ", 0, 0
        at = joined.find(sought)
        while at >= 0:
            word += joined.count(b" ", last, at)  # blanks since the place before: linear however many places there are
            places.append(word)
            base.add(label)
            last, at = at, joined.find(sought, at + 1)
    for automaton in automata:
        if b" " + automaton.needed + b" " in joined:
            firsts = {automaton.steps[s] for s in automaton.open(0) if s < len(automaton.steps)}
            if any((None in firsts or word in firsts) and automaton.end_from(words, i) is not None for i, word in enumerate(words)):
                found.add(automaton.label)
    score = 1.0 if any(x.endswith("-text") for x in found) else 0.9 if found else 0.5 if base else 0.0
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found)), "score": score}


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: word count, phrase places (counted in words from 0), labels and a score.

    ``base_labels`` come from phrases, ``labels`` add those of matching templates.  The score is 1 for a whole
    licence text, 0.9 for a notice, 0.5 for a phrase alone and 0 without any.  A null text counts as empty.
    """
    automata = [compile_template(*x) for x in templates.items()]
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [scan(words_of(text.as_py()), automata) for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in rows], kind) for k, kind in kinds.items()]],
                                          names=[id_col, *kinds])

    schema = docs.select(id_col).schema
    for part in RESULT.split(", "):
        schema = schema.add(*part.split(" "))
    return docs.select(id_col, text_col).mapInArrow(by_batch(find), schema)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan every text of ``documents`` for licences."""
    return find_licenses(corpus_table(spark, root, "documents"))
