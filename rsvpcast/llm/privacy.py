"""Personal data in texts, and the terms that give it away.

Mail addresses, IP addresses, card numbers and phone numbers follow fixed
patterns. A further term is sanitised when the corpus shows that it reveals
such an entity: its pointwise mutual information with the entity, as a share of
the entity's own information content, reaches a disclosure threshold.

Everything here is DataFrame expressions. Spans count code points from 0; their
end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import prefiltered, saved, unused

KINDS = ("email", "ip", "card", "phone", "term")
# What a span of each kind is generalised to; terms are removed.
LABELS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "")

# Possessive repeats and look-behinds keep long runs of letters or digits linear;
# they match what the plain repeats would.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this character has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
WORD_EDGE = r"[^\p{L}\p{N}]+"
# One of this many texts shows which words are too common to reveal anything.
SHOWN = 8

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def spans_of(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    The matches and the gaps between them alternate, so their lengths add up to
    the positions.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(acc: Column, step: Column) -> Column:
        begin = acc["at"] + step["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (begin + step["size"]).alias("end"), step["value"].alias("value"))
        return F.struct((begin + step["size"]).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), start, add, lambda acc: acc["spans"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weigh(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    values = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), weigh)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> Column:
    """Mail addresses, IP addresses, card and phone numbers of ``text``, by start and kind."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    holds = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: F.length(digits(s["value"])).between(12, 19) & luhn(digits(s["value"])),
        "phone": lambda s: F.length(digits(s["value"])).between(9, 15),
    }
    found = []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
        spans = F.filter(spans_of(text, F.lit(pattern), kind), holds[kind])
        found.append(F.when(possible, spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def words_of(text: Column) -> Column:
    """Distinct lower-case words (letters and digits) of three characters or more."""
    return F.filter(F.array_distinct(F.split(F.lower(text), WORD_EDGE)), lambda w: F.length(w) >= 3)


def with_labels(text: Column, spans: Column, labels: Column) -> Column:
    """``text`` with each span replaced by the label of its kind; overlapping ones by the first one's."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(acc: Column, span: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        parts = F.when(span["start"] >= acc["at"], F.concat(acc["parts"], F.array(before, F.get(labels, span["kind"])))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.aggregate(spans, start, add, finish)


def kinship(text: Column) -> Column:
    """A hash that near copies of ``text`` mostly share: the least one of its runs of three words."""
    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)])))

    # Within a lambda the text is split once, not for each run.
    return F.get(F.transform(F.array(F.split(F.lower(text), WORD_EDGE)), least), 0)


def disclosing_terms(docs: DataFrame, found: DataFrame, text: str, threshold: float, support: int) -> DataFrame:
    """(term) that reveal an entity of ``found`` according to the whole corpus.

    All numbers count groups of near copies, so a text counts once however often it is
    copied and changed a little. ``support`` groups at least have to hold both the term and
    the entity, wherever they stand. Words inside an entity are not terms of its text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    mark = kinship(whole)
    # The hash of a text comes before its words are exploded, or it would be taken once per word.
    held = found.select(kinship(F.col("text")).alias("mark"), F.col("spans.value").alias("entities")).select("mark", F.explode("entities").alias("entity"))
    held = saved(held.select("mark", F.lower("entity").alias("entity")).distinct(), "text-entities")
    entities = held.groupBy("entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity") >= support)
    held = saved(held.join(entities, "entity"), "repeated-entities")
    most = held.agg(F.max("n_entity")).first()[0]
    if most is None:
        return held.select(F.col("entity").alias("term"))
    n = float(docs.select(mark).distinct().count())

    def widest(n_entity: Column) -> Column:
        """A term in more texts cannot reach the threshold, even if it is in all of the entity's."""
        return 1.001 * F.pow(F.lit(n), F.lit(1 - threshold)) * F.pow(n_entity, F.lit(threshold))

    texts = prefiltered(docs.select(mark.alias("mark"), whole.alias("text")), F.col("mark"), held, F.col("mark"))
    around = with_labels(F.col("text"), base_spans(F.col("text")), F.array(*[F.lit(" ")] * len(KINDS)))
    near = saved(texts.select("mark", F.explode(words_of(around)).alias("term")).distinct(), "words-of-entity-texts")
    rare = near.groupBy("term").agg(F.count("*").alias("n_near")).filter(F.col("n_near").between(support, widest(F.lit(most))))
    together = prefiltered(near, F.xxhash64("term"), rare, F.xxhash64("term")).join(rare, "term").join(held, "mark")
    together = together.filter(F.col("n_near") <= widest(F.col("n_entity"))).groupBy("entity", "term", "n_entity").agg(F.count("*").alias("n_both"))
    # A term never is in fewer texts than in a part of them, so this drops no revealing one.
    part = docs.filter(F.pmod(F.xxhash64(whole), F.lit(SHOWN)) == 0).select(mark.alias("mark"), words_of(whole).alias("terms"))
    shown = part.select("mark", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("n_shown"))
    together = together.filter(F.col("n_both") >= support).join(shown.filter(F.col("n_shown") > widest(F.lit(support))), "term", "left")
    together = saved(together.filter(F.coalesce("n_shown", F.lit(0)) <= widest(F.col("n_entity"))).drop("n_shown"), "entity-terms")
    if together.isEmpty():
        return together.select("term")
    terms = together.select("term").distinct()
    words = docs.select(mark.alias("mark"), words_of(whole).alias("terms")).select("mark", F.explode("terms").alias("term"))
    spread = prefiltered(words, F.xxhash64("term"), terms, F.xxhash64("term")).distinct().groupBy("term").agg(F.count("*").alias("n_term"))
    mutual = F.log(F.lit(n) * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    content = F.log(F.greatest(F.lit(n) / F.col("n_entity"), F.lit(1.001)))
    return together.join(spread, "term").filter(mutual / content >= threshold).select("term").distinct()


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal", threshold: float = 0.8, support: int = 3) -> DataFrame:
    """``docs`` with an array column ``into`` of spans (start, kind, end, value), by start and kind.

    ``kind`` is the index in ``KINDS``. A null text counts as an empty one and
    has no span. Spans of different kinds may overlap. ``threshold`` is the
    share of an entity's information that a term may reveal; ``support`` the number of
    texts, near copies counted once, needed to judge it. An existing column ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    mark = F.xxhash64(whole)
    found = docs.select(whole.alias("text"), base_spans(whole).alias("spans")).filter(F.size("spans") > 0)
    terms = saved(disclosing_terms(docs, found, text, threshold, support), "disclosing-terms")
    marked = docs.withColumn(into, base_spans(whole))
    if terms.isEmpty():
        return marked
    words = docs.select(mark.alias("mark"), words_of(whole).alias("terms")).select("mark", F.explode("terms").alias("term"))
    held = prefiltered(words, F.xxhash64("term"), terms, F.xxhash64("term")).join(terms, "term").distinct()
    held = saved(held.groupBy("mark").agg(F.array_join(F.array_sort(F.collect_list("term")), "|").alias("terms")), "texts-with-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}\p{N}])"))
    texts = prefiltered(docs.select(whole.alias("text"), mark.alias("mark")), F.col("mark"), held, F.col("mark"))
    texts = texts.join(held, "mark").select("mark", spans_of(F.col("text"), pattern, "term").alias("spans"))
    key, more, low = (unused(marked, name) for name in ("_mark", "_terms", "_low"))
    texts = saved(texts.groupBy("mark").agg(F.first("spans").alias(more)).withColumnRenamed("mark", key), "term-spans")
    # Only texts that may hold a term are shuffled.
    bits = F.lit((1 << 20) - 1).cast("long")
    likely = F.broadcast(texts.select(F.col(key).bitwiseAND(bits).alias(low)).distinct())
    possible = marked.join(likely, mark.bitwiseAND(bits) == F.col(low), "left_semi").join(texts, mark == F.col(key), "left").drop(key)
    others = marked.join(likely, mark.bitwiseAND(bits) == F.col(low), "left_anti")
    joined = possible.unionByName(others, allowMissingColumns=True)
    added = F.coalesce(F.col(more), F.array().cast(f"array<{SPAN}>"))
    return joined.withColumn(into, F.array_sort(F.concat(F.col(into), added))).drop(more)


def sanitise(docs: DataFrame, text: str = "text", threshold: float = 0.8, support: int = 3) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by labels and revealing terms removed.

    Overlapping spans are replaced together by the first one's label. Texts
    without a span, null ones included, stay as they are.
    """
    columns, spans = docs.columns, unused(docs, "_personal")
    found = find_personal_data(docs, text, spans, threshold, support)
    replaced = with_labels(F.col(text), F.col(spans), F.array(*map(F.lit, LABELS)))
    clean = F.when(F.size(spans) > 0, replaced).otherwise(F.col(text))
    return found.withColumn(text, clean).select(*columns)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
