"""Chat data of many layouts as canonical turns, and turns as training text.

Datasets store conversations as one row per turn, as nested message lists or as
prompt and answer columns.  A row's layout is recognised by hashing the nested
field paths it fills; each known fingerprint selects a declarative mapping to
turns.  Formatting is reversible: control strings inside a text are escaped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """How rows of one layout become turns.

    ``needs`` are the nested field paths a row must fill, ``may`` those it can leave null.
    ``turns`` are (role, column) pairs in order; or ``items`` names an array column and
    ``role`` and ``text`` its fields; or, without either, a row is itself one turn.
    """
    name: str
    needs: tuple[str, ...]
    may: tuple[str, ...] = ()
    turns: tuple[Turn, ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "text"

    def fingerprints(self) -> list[str]:
        """The hashable path lists of all rows this layout covers."""
        return ["\n".join(sorted({*self.needs, *some})) for n in range(len(self.may) + 1) for some in combinations(self.may, n)]


LAYOUTS = (
    Layout("turn rows", (), ("turn", "role", "text")),
    Layout("messages", ("messages.content", "messages.role"), items="messages", text="content"),
    Layout("from and value", ("conversations.from", "conversations.value"), items="conversations", role="from", text="value"),
    Layout("prompt and response", ("prompt", "response"), ("system",),
           turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", ("completion", "prompt"), ("system",),
           turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", ("instruction", "output"), ("input", "system"),
           turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Names that role fields use for the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Dotted paths of all leaf fields, through structs and arrays of structs."""
    while isinstance(kind, ArrayType):
        kind = kind.elementType
    if not isinstance(kind, StructType):
        return [at]
    return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]


def layout_fingerprint(docs: DataFrame, known: set[str]) -> Column:
    """64-bit hash of the nested field paths, among those ``known``, whose column a row fills."""
    paths = sorted(p for p in field_paths(docs.schema) if p in known)
    filled = [F.when(F.col(f"`{p.split('.')[0]}`").isNotNull(), F.lit(p)) for p in paths]
    return F.xxhash64(F.concat_ws("\n", *filled) if filled else F.lit(""))


def canonical_turns(docs: DataFrame, id_col: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Rows of any known layout as ``id_col, turn, role, text``, one row per turn.

    One table may mix layouts.  Columns that no layout names are ignored.  A row whose
    fingerprint is unknown gives one turn of role ``unknown`` and null text, so nothing
    disappears unseen.  Null texts and roles stay null; an unfilled optional part gives no turn.
    """
    have = set(field_paths(docs.schema))
    known = {p for layout in layouts for p in (*layout.needs, *layout.may)}
    usable = [x for x in layouts if {*x.needs} <= have and (x.needs or {*x.may} <= have)]
    turn_type = "array<struct<turn: bigint, role: string, text: string>>"
    turns, mark = F.lit(None).cast(turn_type), layout_fingerprint(docs, known)
    for layout in usable:
        if layout.items:
            made = F.transform(F.col(layout.items), lambda m, i: F.struct(
                i.cast("long").alias("turn"), m[layout.role].cast("string").alias("role"), m[layout.text].cast("string").alias("text")))
        elif layout.turns:
            parts = [(k, role, c) for k, (role, c) in enumerate(layout.turns) if c in have]
            made = F.filter(F.array(*[F.struct(F.lit(k).cast("long").alias("turn"), F.lit(role).alias("role"),
                                               F.col(c).cast("string").alias("text")) for k, role, c in parts]),
                            lambda t: t["text"].isNotNull())
        else:
            made = F.array(F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                                    F.col("text").cast("string").alias("text")))
        hits = F.lit(False)
        for paths in layout.fingerprints():
            hits = hits | (F.col("_layout") == F.xxhash64(F.lit(paths)))
        turns = F.when(hits, made.cast(turn_type)).otherwise(turns)
    unknown = F.array(F.struct(F.lit(0).cast("long").alias("turn"), F.lit("unknown").alias("role"), F.lit(None).cast("string").alias("text")))
    rows = docs.withColumn("_layout", mark).select(F.col(id_col).alias("_id"), F.explode(F.coalesce(turns, unknown)).alias("_t"))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return rows.select(F.col("_id").alias(id_col), "_t.turn", F.coalesce(names[F.col("_t.role")], F.col("_t.role")).alias("role"), "_t.text")


@dataclass(frozen=True)
class Template:
    """Markers around a turn, and the strings that may not appear unescaped inside one.

    A control string is its first character and a rest.  Escaping puts one more backslash
    between the two, unescaping takes one away, so any text comes back unchanged.
    """
    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    firsts: str = r"[<\[]"
    rests: str = field(default=r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.firsts})(\\*)(?={self.rests})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.firsts})\\(\\*)(?={self.rests})", "$1$2")

    def escape_role(self, role: Column) -> Column:
        return F.replace(F.replace(self.escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(turns: DataFrame, id_col: str = "conv_id", template: Template = Template()) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, where the assistant's texts stand in it.

    Spans are (start, length) in characters, from 0.  Turns are ordered by number, then role and text;
    null texts and roles count as empty.  A conversation is one training text, so it is one row here too.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    parts = turns.select(id_col, F.struct("turn", role.alias("role"), text.alias("text"),
                                          F.concat(F.lit(template.begin), template.escape_role(role), F.lit("\n")).alias("head"),
                                          template.escape(text).alias("body")).alias("_part"))
    chats = parts.groupBy(id_col).agg(F.sort_array(F.collect_list("_part")).alias("_parts"))
    end = len(template.end)
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))
    def step(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct((begin + F.length(p["body"]) + end).alias("at"),
                        F.when(p["role"] == "assistant", F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
    return chats.select(
        id_col,
        F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(template.end))), "").alias("formatted"),
        F.aggregate("_parts", start, step)["spans"].alias("loss_spans"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    pieces = F.split(formatted, rf"\Q{template.end}\E")
    head = len(template.begin)
    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        return F.struct(template.unescape_role(F.substring(piece, F.lit(head + 1), line - head - 1)).alias("role"),
                        template.unescape(F.substring(piece, line + 1, F.length(piece))).alias("text"))
    return F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: template.unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame, id_col: str = "conv_id", template: Template = Template()) -> DataFrame:
    """What can be read back from formatted chats: counts and digests of turns and of the text under the loss mask."""
    read = chats.select(id_col, "formatted", read_turns(F.col("formatted"), template).alias("_turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans"), template).alias("_loss"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_col, F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
