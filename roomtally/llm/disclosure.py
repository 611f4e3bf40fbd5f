"""Removal of personal data and of the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each distinct value is a protected entity, and so is each group of values: a mail
domain, a network, a number's prefix, and each kind. Words that stand next to an
entity and hardly anywhere else disclose it even when it is masked. How strongly is estimated over the whole corpus: the pointwise mutual information
of word and entity as a share of the entity's own information. It is 1 when the
word occurs beside the entity only, and lower the fewer texts show it. Words above one threshold are generalised to
a placeholder, above a higher one removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.bloom import MAX_BLOCKS, build_filter, might_contain
from roomtally.llm.stored import stored

# Runs are matched possessively and from their start, so long texts cost linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
GENERALISE, REMOVE = 0.85, 0.95
_REACH = 5  # words on either side of an entity that count as beside it
_SPAN = "struct<start:int,kind:int,end:int,found:string>"


def _locate(text: Column, pattern: Column, kind: str) -> Column:
    """Spans of a pattern's matches: start and end in characters, kind and matched text."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda before, found: F.struct(F.length(before).alias("before"), found.alias("found")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + part["before"]
        end = begin + F.length(part["found"])
        kind_no = F.lit(KINDS.index(kind))
        span = F.struct(begin.alias("start"), kind_no.alias("kind"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(parts, lambda p: p["found"].isNotNull()), start, add, lambda done: done["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int"))
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d - F.when(d > 9, 9).otherwise(0), F.lit(0)))
    return total % 10 == 0


def _small_parts(found: Column) -> Column:
    short = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(short, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


_VALID = {
    "email": lambda found: F.lit(True),
    "ip": _small_parts,
    "card": lambda found: F.when(F.length(_digits(found)).between(14, 19), _passes_luhn(_digits(found))).otherwise(False),
    "phone": lambda found: F.length(_digits(found)).between(10, 15),
}
#: What values of a kind have in common with others.
_GROUPS = {
    "email": lambda found: F.substring_index(found, "@", -1),
    "ip": lambda found: F.substring_index(found, ".", 2),
    "card": lambda found: F.substring(_digits(found), 1, 6),
    "phone": lambda found: F.substring(_digits(found), 1, 4),
}
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def _valid(spans: Column, test: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda span: test(span["found"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column per kind of :data:`PATTERNS` that holds its spans; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("_digits", text.rlike("[0-9]"))
    none = F.array().cast(f"array<{_SPAN}>")
    columns = {}
    for kind, pattern in PATTERNS.items():
        hint = _HINTS[kind]
        likely = F.lit(True) if kind == "email" else F.col("_digits")
        likely = likely & F.contains(text, F.lit(hint)) if hint else likely
        columns[kind] = F.when(likely, _valid(_locate(text, F.lit(pattern), kind), _VALID[kind])).otherwise(none)
    return found.withColumns(columns).drop("_digits")


def _terms(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def _neighbours(found: DataFrame) -> DataFrame:
    """A row ``term, entity, source`` for each word beside each entity; ``source`` is a hash of the text.

    A value stands for three entities: itself, its group and its kind.
    """
    spans = F.explode(F.concat(*PATTERNS)).alias("span")
    text = F.coalesce("text", F.lit(""))
    value = F.lower("span.found")
    group = F.get(F.array(*[_GROUPS[kind](value) for kind in PATTERNS]), F.col("span.kind"))
    entities = F.array(
        F.xxhash64("span.kind", value), F.xxhash64("span.kind", F.lit("group"), group), F.xxhash64("span.kind", F.lit("kind"))
    )
    near = found.select(text.alias("text"), F.xxhash64("text").alias("source"), spans).select(
        "source",
        entities.alias("entities"),
        F.substring("text", F.greatest(F.col("span.start") - 99, F.lit(1)), F.least(F.col("span.start"), F.lit(100))).alias("left"),
        F.substring("text", F.col("span.end") + 1, F.lit(100)).alias("right"),
    )
    # Words that hold digits or an @ may be personal data themselves.
    words = lambda side: F.filter(F.split(side, r"\s+"), lambda w: ~w.rlike("[0-9@]"))
    left = F.reverse(F.slice(F.reverse(words("left")), 1, _REACH))
    both = F.concat(left, F.slice(words("right"), 1, _REACH))
    beside = near.select("source", "entities", F.explode(_terms(F.array_join(both, " "))).alias("term")).where("term != ''")
    return beside.select("source", "term", F.explode("entities").alias("entity"))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``term`` and ``disclosure`` of words that disclose an entity to at least :data:`GENERALISE`.

    A word that few texts show beside the entity may stand there by chance, so its
    count elsewhere is raised by a factor of 1 + 1/n² for n texts: twofold for one
    text, hardly for six. Counts cover all documents; only words seen beside an
    entity are counted corpus-wide, for which a Bloom filter of fixed size picks
    them out before anything is shuffled.
    """
    beside = _neighbours(find_personal_data(docs))
    pairs = beside.groupBy("term", "entity", "source").count().groupBy("term", "entity")
    pairs = pairs.agg(F.sum("count").alias("together"), F.count("*").alias("sources")).checkpoint()
    listed = build_filter(pairs.select("term").distinct(), "term", MAX_BLOCKS)
    words = docs.select(F.explode(_terms(F.col("text"))).alias("term"))
    counted = words.groupBy(F.when(might_contain(listed, F.col("term"), MAX_BLOCKS), F.col("term")).alias("term")).count()
    counted = counted.checkpoint()
    total = counted.agg(F.sum("count")).scalar()
    places = pairs.groupBy("entity").agg(F.sum("together").alias("places"))
    chance = 1 + 1 / (F.col("sources") * F.col("sources"))
    spread = F.log(F.greatest(F.col("count") / F.col("together"), F.lit(1.0)) * chance)
    known = pairs.join(counted.where("term IS NOT NULL"), "term").select("term", "entity", spread.alias("spread"))
    # No entity has more information than one seen once, so common words leave before the next join.
    known = known.where(F.col("spread") <= (1 - GENERALISE) * F.log(total)).join(places, "entity")
    share = F.when(total > F.col("places"), 1 - F.col("spread") / F.log(total / F.col("places")))
    known = known.groupBy("term").agg(F.max(share).alias("disclosure"))
    return known.where(F.col("disclosure") >= GENERALISE).checkpoint()


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column per kind of pattern, and ``term`` for the disclosing words; each holds spans.

    ``docs`` has ``doc_id`` and ``text`` and keeps its other columns, none of which
    may be named as a kind. Null and empty texts have no spans; repeated rows get
    the same spans each; an empty table stays empty.
    """
    disclosing = disclosing_terms(docs)
    listed = build_filter(disclosing, "term", MAX_BLOCKS)
    source = F.xxhash64("text")
    words = docs.select("doc_id", source.alias("source"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    held = words.where(might_contain(listed, F.col("term"), MAX_BLOCKS)).join(disclosing, "term")
    held = held.groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"))
    held = held.agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("_terms"))
    # Long tables of terms outgrow a broadcast, so tables of any size take the same plan.
    found = find_personal_data(docs).join(
        stored(held, "disclosure").hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (source == F.col("_source")), "left"
    )
    listing = F.array_join(F.map_keys("_terms"), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), listing, F.lit(r")(?!\p{L})"))
    term = F.when(F.col("_terms").isNotNull(), _locate(F.col("text"), pattern, "term"))
    found = found.withColumn("term", F.coalesce(term, F.array().cast(f"array<{_SPAN}>")))
    return found.withColumn("disclosures", F.col("_terms")).drop("_doc", "_source", "_terms")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked by its kind and disclosing words generalised or removed.

    The columns stay as they are, with ``n_chars``, where there is one, brought up
    to date. Spans that overlap are masked as one. A null text stays null.
    """
    found, text = find_spans(docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))), F.col("text")

    def mask(span: Column) -> Column:
        words = F.when(F.element_at("disclosures", F.lower(span["found"])) >= REMOVE, "").otherwise("[TERM]")
        labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])
        return F.when(span["kind"] == len(PATTERNS), words).otherwise(F.get(labels, span["kind"]))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["start"] >= done["at"], mask(span)).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], kept, label).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    found = found.withColumn("_spans", F.array_sort(F.concat(*KINDS)))
    clean = F.aggregate(
        "_spans", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    )
    found = found.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(text))
    renewed = {"text": text, "n_chars": F.length("text").cast("long")}
    return found.select(*[renewed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
