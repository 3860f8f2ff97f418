"""Fill-in-the-middle training texts, cut at unit borders by one regular expression per row.

``regexp_count`` gives the number of units of a text (lines, by default). Two hashes of the
row's key pick the borders, and the counts before them become quantifiers of the row's own
pattern: ``(unit{a})(unit{b-a})(rest)``. A single match therefore cuts the text, and the
replacement puts the parts and their markers into the wanted order. The quantifiers are
possessive: they never give back a unit, and the regular expression engine runs them as a
loop, so texts of millions of lines need no deeper stack.

Everything is a built-in function. Nothing is shuffled or gathered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line feed, or what follows the last one.
LINES = r"[^\n]*+\n|[^\n]++"
MARKERS = ("<P>", "<S>", "<M>")
#: Order of prefix (1), suffix (3) and middle (2) in each form, with the marker of each.
FORMS = {"psm": ((0, 1), (1, 3), (2, 2)), "spm": ((1, 3), (0, 1), (2, 2))}


def _draw(key: Column, seed: int, place: int) -> Column:
    """The ``place``-th of eight 32-bit numbers that a hash of the row's key gives."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place - 7, 8), 16, 10).cast("bigint")


def _layout(form: str, markers: tuple[str, str, str]) -> str:
    """The replacement that writes a form, with markers quoted."""
    return "".join(re.sub(r"([\\$])", r"\\\1", markers[m]) + f"${group}" for m, group in FORMS[form])


def _after(output: Column, marker: str) -> Column:
    """How many characters come before what follows a marker."""
    return F.instr(output, marker) + len(marker) - 1


def rearrange(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = LINES,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """``(key, text, n, form, prefix_chars, middle_chars, output)`` for each row of ``docs``.

    ``n`` is the number of units. About ``percent`` of the texts are rearranged, of those about
    ``spm_percent`` with the suffix first (``spm``), the others with the prefix first (``psm``).
    Empty texts and texts that hold a marker stay as they are (``plain``), without part
    lengths. A null text counts as an empty one, a null key as an empty key. Rows with equal keys
    and texts get equal results. Other columns of ``docs`` are left out, whatever their names.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("key"), value.alias("text"))
    held = [F.contains("text", F.lit(marker)) for marker in markers]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | (_draw(F.col("key"), seed, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(F.col("key"), seed, 4) % 100 < spm_percent, "spm").otherwise("psm")
    counted = rows.select("key", "text", F.regexp_count("text", F.lit(unit)).cast("bigint").alias("n"), form.alias("form"))

    borders = [_draw(F.col("key"), seed, place) % (F.col("n") + 1) for place in (1, 2)]
    first, last = F.least(*borders), F.greatest(*borders)
    units = [F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)")) for count in (first, last - first)]
    pattern = F.concat(F.lit(r"\A"), *units, F.lit(r"((?s:.*))"))
    layout = F.when(F.col("form") == "spm", _layout("spm", markers)).otherwise(_layout("psm", markers))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    written = counted.withColumn("output", output)

    out, (_, second, third) = F.col("output"), markers
    next_part = F.when(F.col("form") == "spm", F.instr(out, third)).otherwise(F.instr(out, second))
    rearranged = F.col("form") != "plain"
    return written.select(
        F.col("key").alias(key),
        F.col("text"),
        "n",
        "form",
        F.when(rearranged, next_part - 1 - _after(out, markers[0])).cast("bigint").alias("prefix_chars"),
        F.when(rearranged, F.length(out) - _after(out, third)).cast("bigint").alias("middle_chars"),
        "output",
    )


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`rearrange` was given, from its output and form alone."""

    def undone(name: str) -> Column:
        pattern = r"(?s)\A" + "".join(f"{re.escape(markers[m])}(.*)" for m, _ in FORMS[name]) + r"\z"
        place = {group: i for i, (_, group) in enumerate(FORMS[name], 1)}
        return F.regexp_replace(output, pattern, "".join(f"${place[group]}" for group in (1, 2, 3)))

    return F.when(form == "psm", undone("psm")).when(form == "spm", undone("spm")).otherwise(output)
