"""Line-first cleaning of texts, with DataFrame functions only.

Every line is judged by its punctuation, by how much it looks like a
navigation bar and by boilerplate phrases in English, French, German and
Spanish. Menus with one item per line show as runs of very short lines without
sentence punctuation, which fail together. Failing lines are removed,
and a text that loses too large a share of its characters is rejected as a
whole. Counts of words, symbols, repeated lines and repeated passages of each
whole text come along and reject texts that are too short or repeat
themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: blank, tab, line feed to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD_START = r"[^\x20\x09-\x0D]"

MIN_WORDS = 50
#: Percent of words that may lie in three-word windows found more than once.
MAX_REPEAT_PERCENT = 50
#: Share of a text's visible characters that its failing lines may hold.
MAX_LOST = 0.3
#: Marks such as # or % that a line may hold per word.
MAX_SYMBOLS_PER_WORD = 0.3
#: Exclamation and question marks that a line may hold per word.
MAX_SHOUTS_PER_WORD = 0.5
#: Separators per word from which a line is a navigation bar.
MIN_SEPARATORS_PER_WORD = 0.2

#: Words and characters that an item of a menu has at most. The second holds for scripts without blanks.
MAX_ITEM_WORDS = 4
MAX_ITEM_CHARS = 40
#: Consecutive items from which short lines are a menu.
MIN_ITEMS = 3
#: Marks that set sentences and their parts apart.
SENTENCE_MARKS = r"[.,;:!?…。、，；：！？।؟،]"

#: Lines of more words are prose, whatever phrases they contain.
MAX_BOILERPLATE_WORDS = 30
#: Any of the marks that the punctuation and navigation rules count.
MARKS = r"[#*$%&<>{}\\^~=!?|»›•]"
#: Phrases of page furniture rather than of the text itself.
BOILERPLATE = (r"(?iu)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|we use cookies|"
               r"accept (all )?cookies|click here|read more|sign up|log ?in|subscribe (now|to our)|lorem ipsum|"
               r"enable javascript|back to top|skip to (main )?content|licensed under|copyright \(c\)|"
               r"tous droits réservés|conditions (générales )?d['’]utilisation|politique de (confidentialité|cookies)|"
               r"mentions légales|nous utilisons des cookies|accepter (tous )?les cookies|cliquez ici|en savoir plus|"
               r"lire la suite|inscrivez-vous|connectez-vous|abonnez-vous|active[rz] javascript|retour en haut|"
               r"aller au contenu|sous licence|"
               r"alle rechte vorbehalten|nutzungsbedingungen|datenschutz(erklärung|richtlinie|bestimmungen|hinweise)|"
               r"cookie-richtlinie|wir verwenden cookies|cookies (akzeptieren|zulassen)|hier klicken|klicken sie hier|"
               r"mehr erfahren|weiterlesen|jetzt (anmelden|registrieren|abonnieren)|javascript aktivieren|"
               r"zurück nach oben|zum (haupt)?inhalt springen|lizenziert unter|"
               r"todos los derechos reservados|(términos|condiciones) de (uso|servicio)|política de (privacidad|cookies)|"
               r"(utilizamos|usamos) cookies|aceptar (todas )?(las )?cookies|ha(z|ga) clic aquí|leer más|regístr(ate|ese)|"
               r"inici(ar|a|e) sesión|suscríb(ete|ase)|activ(ar|a|e) javascript|volver arriba|(saltar|ir) al contenido|"
               r"bajo (la |una )?licencia)")


def _visible(text: Column) -> Column:
    """Characters (code points) of ``text`` outside white space."""
    return F.length(F.regexp_replace(text, SPACE + "+", ""))


def _marks(text: Column, marks: str) -> Column:
    """How many of ``marks`` (a character class) ``text`` holds."""
    return F.length(text) - F.length(F.regexp_replace(text, marks + "+", ""))


def line_passes(line: Column) -> Column:
    """Whether a line with at least one word passes every rule for single lines."""
    words = F.size(F.split(F.trim(line), SPACE + "+")).cast("double")
    return (~line.rlike(MARKS) | (
        (_marks(line, r"[#*$%&<>{}\\^~=]") <= words * MAX_SYMBOLS_PER_WORD)
        & (_marks(line, "[!?]") <= F.greatest(words * MAX_SHOUTS_PER_WORD, F.lit(3.0)))
        & (_marks(line, "[|»›•]") < F.greatest(words * MIN_SEPARATORS_PER_WORD, F.lit(1.0)))
    )) & ((words > MAX_BOILERPLATE_WORDS) | ~line.rlike(BOILERPLATE))


def _is_item(line: Column) -> Column:
    """Whether a line with at least one word could be an item of a menu."""
    return ((F.length(F.trim(line)) <= MAX_ITEM_CHARS) & ~line.rlike(SENTENCE_MARKS)
            & (F.size(F.split(F.regexp_replace(line, f"^{SPACE}+|{SPACE}+$", ""), SPACE + "+")) <= MAX_ITEM_WORDS))


def _in_menu(items: str, at: Column) -> Column:
    """Whether the line at ``at`` lies in a run of :data:`MIN_ITEMS` or more lines marked in the array ``items``."""
    runs = (reduce(Column.__and__, (F.get(items, at + i) for i in range(first, first + MIN_ITEMS))) for first in range(1 - MIN_ITEMS, 1))
    return F.get(items, at) & F.coalesce(reduce(Column.__or__, runs), F.lit(False))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word windows that occur twice or more.

    Windows are compared by 64-bit hashes. Only texts whose windows are not
    all distinct have them sorted, so that equal ones lie side by side; the
    words they cover follow from the windows' places.
    """
    df = df.withColumn("_windows", F.transform(
        F.when(F.size("_words") > 2, F.slice("_words", 1, F.size("_words") - 2)).otherwise(F.array().cast("array<string>")),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    df = df.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, i: (w["h"] == F.get("_sorted", i + 1)["h"]) | (
            (i > 0) & (w["h"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"]))),
        lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def clean_lines(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text) line by line.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` of the whole text, ``base_failed``,
    ``kept``, ``lost_share`` (of visible characters, 0 to 1), ``n_bad_lines``
    and ``clean_text`` (the passing lines in order), then the columns named in
    ``carry``. Others are ignored; every row gives one row. A null or blank text has no words: its
    counts are 0, ``base_failed`` is true and ``clean_text`` is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    extra = [F.col(c).alias(f"_{c}_") for c in carry]
    df = docs.select("doc_id", text.alias("_text"), *extra)
    extra = [f"_{c}_" for c in carry]
    df = df.withColumn("_words", F.array_remove(F.split("_text", SPACE + "+"), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD_START)))
    df = df.withColumn("_items", F.transform("_lines", _is_item))
    df = df.select("doc_id", *extra, "_text", "_words", "_lines", _visible(F.col("_text")).cast("long").alias("word_chars"),
                   F.filter("_lines", lambda x, i: ~_in_menu("_items", i) & line_passes(x)).alias("_good"))
    df = _repeated_words(df).withColumn("clean_text", F.array_join("_good", "\n"))
    bad = F.size("_lines") - F.size("_good")
    # The generator keeps a later filter on the verdict from being moved below
    # it, where the steps above would be computed anew for every window.
    df = df.select("doc_id", *extra, "clean_text", F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"), "word_chars",
        _marks(F.col("_text"), "[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.when(bad > 0, F.lit(1.0) - _visible(F.col("clean_text")) / F.col("word_chars")).otherwise(0.0).alias("lost_share"),
        bad.cast("long").alias("n_bad_lines")))))
    df = df.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     (~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST)).alias("kept"),
                     "lost_share", "n_bad_lines", "clean_text", *(F.col(f"_{c}_").alias(c) for c in carry))
