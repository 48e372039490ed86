"""Chat conversations as training text, with a flag for what the loss covers.

A template says how a turn is marked, which role follows which, and whose text is trained on. Strings in a
text that could be taken for marks get a backslash after their first character (one more if they have some
already), so the marks stay unambiguous and every text can be read back. All of it is DataFrame expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class Template(NamedTuple):
    """A turn is ``begin``, the role, ``middle``, the text, ``end``. ``reserved`` are further strings that
    a model could take for marks. ``moves`` has the roles that may follow each state; a role is the next
    state."""

    begin: str = "<s>"
    middle: str = "[INST]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[/INST]", "<<SYS>>", "<</SYS>>")
    trained: tuple[str, ...] = ("assistant",)
    moves: tuple[tuple[str, str], ...] = (
        ("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))

    @property
    def _marks(self) -> tuple[str, str]:
        marks = (self.begin, self.middle, self.end, *self.reserved)
        return "[" + "".join(sorted({re.escape(m[0]) for m in marks})) + "]", "|".join(re.escape(m[1:]) for m in marks)

    def escape(self, text: Column) -> Column:
        first, rest = self._marks
        return F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1$2\\")

    def unescape(self, text: Column) -> Column:
        first, rest = self._marks
        return F.regexp_replace(text, rf"({first})(\\*)\\(?={rest})", "$1$2")


def formatted(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, valid, segments, formatted`` for each conversation of ``rows`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    ``segments`` are the parts of the text in order, each with its ``loss`` flag; ``formatted`` is all of
    them joined. ``valid`` says whether the roles follow the template's moves from start to end. Rows are
    ordered by turn, null first, then role and text; repeated rows are turns of their own. Null roles and
    texts are empty. Rows with a null ``conv_id`` form one conversation.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", empty("role").alias("role"), empty("text").alias("text")))).alias("turns"))
    allowed = F.array(*(F.lit(f"{a}\n{b}") for a, b in template.moves))
    step = lambda state, t: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), t.role)), t.role).otherwise("invalid")
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.begin), template.escape(t.role), F.lit(template.middle)), F.lit(False)),
        part(template.escape(t.text), t.role.isin(*template.trained)),
        part(F.lit(template.end), F.lit(False)))))
    return (turns.select("conv_id", (F.aggregate("turns", F.lit("start"), step) != "invalid").alias("valid"), segments.alias("segments"))
            .select("*", F.array_join("segments.text", "").alias("formatted")))


def turns_of(text: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    parts = F.filter(F.split(text, re.escape(template.begin)), lambda x: x != "")
    body = lambda x: F.substring_index(x, template.end, 1)
    role = lambda x: F.substring_index(body(x), template.middle, 1)
    return F.transform(parts, lambda x: F.struct(
        template.unescape(role(x)).alias("role"),
        template.unescape(F.substring(body(x), F.length(role(x)) + len(template.middle) + 1, F.length(x))).alias("text")))


def digests(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text under the loss."""
    trained = F.filter("segments", lambda s: s.loss)
    back = formatted(rows, template).select(
        "conv_id", "valid", turns_of(F.col("formatted"), template).alias("turns"), F.length("formatted").alias("size"),
        F.array_join(F.transform(trained, lambda s: template.unescape(s.text)), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("bigint").alias("formatted_chars"), "valid")
