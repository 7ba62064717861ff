"""Chat records of different layouts turned into one training format.

A record's nested field paths are hashed into a fingerprint, the fingerprint selects a
declarative mapping, and the mapping yields canonical turns of role and text. Turns are then
written with marks between them, and any mark inside a text is escaped so that the text comes
back unchanged and cannot forge a turn. Everything is a built-in expression on one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = """messages array<struct<role string, content string>>,
    conversations array<struct<`from` string, value string>>, system string,
    instruction string, input string, output string, prompt string, completion string,
    response string"""

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ANY_LENGTH = {"maxStringLen": str(2 ** 31 - 1)}  # from_json's default gives null beyond 20 million characters
MARK = r"(?=\||/?s>|/?INST\])"  # what follows the first character of a control string


def _turn(role: str, path: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(f"_record.{path}").alias("text"))


def _listed(path: str, role: str, text: str) -> Column:
    return F.transform(f"_record.{path}", lambda m: F.struct(
        _role(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))


def _role(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(
        F.coalesce(name, F.lit("")))


def layouts() -> dict[tuple[str, ...], Column]:
    """The mapping to canonical turns for each known set of nested field paths."""
    ask, task = _turn("user", "prompt"), _turn("user", "instruction")
    detailed = F.struct(F.lit("user").alias("role"), F.concat(
        "_record.instruction", F.lit("\n\n"), "_record.input").alias("text"))
    system = _turn("system", "system")
    plain = {
        ("instruction", "output"): [task, _turn("assistant", "output")],
        ("instruction", "input", "output"): [detailed, _turn("assistant", "output")],
        ("prompt", "completion"): [ask, _turn("assistant", "completion")],
        ("prompt", "response"): [ask, _turn("assistant", "response")],
    }
    found = {paths: F.array(*turns) for paths, turns in plain.items()}
    found |= {("system", *paths): F.array(system, *turns) for paths, turns in plain.items()}
    for paths, turns in {
            ("messages[].role", "messages[].content"): _listed("messages", "role", "content"),
            ("conversations[].from", "conversations[].value"): _listed("conversations", "from", "value"),
    }.items():
        found[paths] = turns
        found[("system", *paths)] = F.concat(F.array(system), turns)
    return found


def _present(path: str) -> Column:
    if "[]." not in path:
        return F.col(f"_record.{path}").isNotNull()
    parent, child = path.split("[].")
    return F.exists(f"_record.{parent}", lambda m: m[child].isNotNull())


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` plus ``fingerprint`` and ``turns`` (role, text) read from a JSON text column.

    Fields that no mapping names are ignored and a null field counts as absent. A record that is
    null, malformed, empty or of an unknown layout has null turns, so that it can be told apart
    and given a mapping; its fingerprint shows which records share the layout. Columns already
    named ``fingerprint`` or ``turns`` are replaced.
    """
    known = layouts()
    paths = sorted({p for layout in known for p in layout})
    here = F.concat_ws(",", *[F.when(_present(p), p) for p in paths])
    turns = F.lit(None)
    for layout, mapping in known.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(",".join(sorted(layout)))),
                       mapping).otherwise(turns)
    return (records.withColumn("_record", F.from_json(record, RECORD_SCHEMA, ANY_LENGTH))
            .withColumn("fingerprint", F.xxhash64(here))
            .withColumn("turns", turns).drop("_record"))


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + MARK, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + MARK, "$1")


def format_turns(chats: DataFrame) -> DataFrame:
    """``chats`` (with ``turns``) plus ``segments`` and ``formatted``.

    ``formatted`` is the training text. ``segments`` holds the same text in pieces, each with a
    flag ``loss`` that is true for the texts of assistant turns only, ready for a tokenizer that
    masks the loss piece by piece. Null turns give null results, no turns an empty text.
    """
    def piece(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    off = F.lit(False)
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), off),
        piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(END), off))))
    return chats.withColumn("segments", pieces).withColumn(
        "formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds: the inverse of ``format_turns``."""
    parts = F.split(formatted, r"<\|im_end\|>")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part):
        sides = F.split(part, r"<\|im_sep\|>")
        return F.struct(unescape(F.substring(sides[0], len(START) + 1, 2 ** 31 - 1)).alias("role"),
                        unescape(sides[1]).alias("text"))

    return F.transform(turns, turn)


def chat_records(conversations: DataFrame) -> DataFrame:
    """One JSON record of ``messages`` for each conv_id of a table with one row for each turn.

    Rows are ordered by turn, then role and text; a null role or text is taken as empty.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("content"))
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
    plain = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return chats.select("conv_id", F.to_json(F.struct(plain.alias("messages"))).alias("record"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what a reader gets back from the result.

    Turn count and digest come from the formatted text, the loss figures from the pieces under
    the loss mask.
    """
    chats = format_turns(canonical_turns(chat_records(conversations)))
    turns = read_turns(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read_back = chats.select("conv_id", "fingerprint", "formatted", turns.alias("turns"), learned.alias("learned"))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "fingerprint")
