"""Finds benchmark questions in documents, also with other numbers, names and units.

Texts become templates in which such words are typed placeholders. Windows of
a document are looked up among those of the benchmark, by their words and by
their templates. Around each match the whole item is laid beside the document:
its words must be the same there, or placeholders of one type that map one to
one, as they do when a question was only given new parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mestolo.functions.columns import bind

WINDOW = 5
#: A template is looked up only with so many ordinary words, or placeholders would match by chance.
LEAST_ORDINARY = 3
SIMILARITY = 0.8
BROADCAST_WINDOWS = 500_000
#: A hash alone takes far less memory than a window with its place.
BROADCAST_HASHES = 5_000_000

#: Units of measure, time and money.
UNITS = ("mm cm km ft yd mi miles mile metres meters metre meter mg kg lb lbs oz ounces pounds grams kilograms tons ml cl dl "
         "litres liters litre liter gallons gallon seconds second minutes minute hours hour days day weeks week months month years year "
         "dollars dollar euros euro cents cent usd eur gbp percent degrees kmh mph").split()
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
#: Stands before a word that is capitalised although it follows a small letter, digit or comma: a name.
NAME_MARK = "\uE000"
NAME_START = r"([\p{Ll}\p{N},;][\s\p{Z}]++)(?=\p{Lu}\p{Ll})"
#: Stands before any other capitalised word: a name or the start of a sentence.
OPENING_MARK = "\uE001"
OPENING_START = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}\p{N}\x{E000}])"
#: Ends a word: all but letters, marks and digits; within a number also these: . , : /
SEPARATOR = r"(?:[^\p{L}\p{M}\p{N}\x{E000}\x{E001}.,:/]|[.,:/](?![0-9]))+"


def _words(text: Column) -> Column:
    named = F.regexp_replace(text, NAME_START, "$1" + NAME_MARK)
    return F.split(F.lower(F.regexp_replace(named, OPENING_START, OPENING_MARK)), SEPARATOR)


def _item_words(text: Column) -> Column:
    """Words of an item; one that is a name within a sentence is a name at the start of others too."""
    words = F.filter(_words(text), lambda w: _plain(w) != "")
    return F.transform(words, lambda w: F.when(F.array_contains(words, F.concat(F.lit(NAME_MARK), _plain(w))) & _capital(w),
                                               F.concat(F.lit(NAME_MARK), _plain(w))).when(_capital(w) & ~_named(w), _plain(w)).otherwise(w))


def _capital(word: Column) -> Column:
    return (word >= NAME_MARK) & (word < "\uE002")


def _named(word: Column) -> Column:
    return (word >= NAME_MARK) & (word < OPENING_MARK)


def _plain(word: Column) -> Column:
    return F.when(_capital(word), F.substring(word, 2, 1 << 30)).otherwise(word)


def _template(word: Column) -> Column:
    """The placeholder of a number, name or unit; any other word itself."""
    return F.when((word >= "0") & (word < ":"), NUMBER).when(_named(word), NAME).when(_plain(word).isin(UNITS), UNIT).otherwise(_plain(word))


def _hash(hashes: str, size: int) -> Column:
    """Hash of the words from ``at`` on, given those of each word."""
    return F.xxhash64(*(F.get(hashes, F.col("at") + k) for k in range(size)))


def _hashed(words: DataFrame, column: str) -> DataFrame:
    return words.withColumns({"plain": F.transform(column, lambda w: F.xxhash64(_plain(w))),
                              "template": F.transform(column, lambda w: F.xxhash64(_template(w)))})


def _covered(window: int) -> Column:
    """The windows of ``item_words`` that ``passage``, the words laid beside them, matches.

    Where placeholders contradict each other only windows of the same words
    count, and ``apart`` keeps them from adding to those of other passages.
    """
    pairs = F.zip_with("item_words", "passage", lambda i, d: F.struct(
        F.coalesce(_plain(i) == _plain(d), F.lit(False)).alias("same"),
        F.coalesce((_template(i) != _plain(i)) & ((_template(i) == _template(d)) | (_named(i) & _capital(d))), F.lit(False)).alias("alike"),
        (_template(i) == _plain(i)).alias("ordinary"), _plain(i).alias("item"), _plain(d).alias("doc")))

    def choose(pairs: Column) -> Column:
        part = lambda at: F.slice(pairs, at + 1, window)
        starts = F.sequence(F.lit(0), F.col("item_windows") - 1)
        same = F.filter(starts, lambda at: F.forall(part(at), lambda x: x["same"]))
        alike = F.filter(starts, lambda at: F.forall(part(at), lambda x: x["same"] | x["alike"]))
        certain = lambda at: F.size(F.filter(part(at), lambda x: x["ordinary"])) >= LEAST_ORDINARY
        slots = lambda windows: F.filter(F.flatten(F.transform(windows, part)), lambda x: ~x["ordinary"])
        return bind(alike, lambda windows: bind(bind(slots(windows), one_to_one), lambda consistent: F.struct(
            F.when(consistent & F.exists(windows, certain), windows).otherwise(same).alias("windows"),
            F.when(~consistent, F.xxhash64("passage")).alias("apart"))))

    def one_to_one(slots: Column) -> Column:
        count = lambda value: F.size(F.array_distinct(F.transform(slots, value)))
        both = count(lambda x: F.concat_ws(" ", x["item"], x["doc"]))
        return (count(lambda x: x["item"]) == both) & (count(lambda x: x["doc"]) == both)

    return bind(pairs, choose)


def _beside(start: Column) -> Column:
    """The ``item_size`` words of a document from ``start`` on, null before its first and after its last word.

    No lambda: Spark would hold a copy of the whole text for every match until it has gone through all of them.
    """
    before = F.greatest(-start, F.lit(0))
    inside = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_size") - before)
    none = F.lit(None).cast("string")
    return F.concat(F.array_repeat(none, before), inside, F.array_repeat(none, F.col("item_size") - before - F.size(inside)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
               similarity: float = SIMILARITY, broadcast_windows: int = BROADCAST_WINDOWS,
               broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """(doc_id, item_id, coverage) for every document that holds a benchmark item.

    ``coverage`` is the share of the item's windows found in the document, at
    least ``similarity``. ``benchmark`` has item_id and text. An item with
    fewer words than a window is one window, found by the same words only, as
    are items made of little but numbers, names and units. Texts that are null
    or have no words match nothing. Equal items are all reported; a repeated
    document is reported once.

    Windows of up to ``broadcast_windows`` are sent to every task. Of a larger
    benchmark only the hashes are, up to ``broadcast_hashes``, so that windows
    found nowhere in it are dropped where they are read. The rest is joined by
    hashes, and only documents that share one are read again for their words.
    """
    listed = benchmark.select("item_id", _item_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    listed = listed.withColumn("item_key", F.xxhash64("item_words"))
    # Equal items are looked for once, however often a benchmark repeats them.
    items = listed.select("item_key", "item_words").distinct().select(
        "*", F.size("item_words").alias("item_size"), F.greatest(F.size("item_words") - window + 1, F.lit(1)).alias("item_windows"))
    short = sorted(r.item_size for r in items.where(F.col("item_size") < window).select("item_size").distinct().collect())

    ordinary = F.size(F.filter(F.slice("item_words", F.col("at") + 1, window), lambda w: _template(w) == _plain(w)))
    seeds = _hashed(items, "item_words").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("item_windows") - 1)))
    by_template = (ordinary >= LEAST_ORDINARY) & (F.col("item_size") >= window)
    seeds = seeds.select("item_key", "item_size", F.col("at").alias("item_at"), F.explode(F.array_distinct(F.array(
        _hash("plain", window), F.when(by_template, _hash("template", window)).otherwise(_hash("plain", window))))).alias("hash"))
    windows = seeds.count()
    few = windows <= broadcast_windows
    if few:
        items, seeds = F.broadcast(items), F.broadcast(seeds)

    words = _hashed(docs.select(F.col(doc_id).alias("doc_id"), _words(F.col(text)).alias("words")), "words")
    if not few:
        words = words.withColumn("words_key", F.xxhash64("words"))
    last = F.size("words") - min([window, *short])
    # Texts without a window give null here; a filter would split every text a second time.
    spread = words.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    plain, template = _hash("plain", window), _hash("template", window)
    hashes = F.array(plain, template, *(_hash("plain", n) for n in short))
    document = ["doc_id", "words"] if few else ["doc_id", "words_key"]
    spread = spread.select(*document, "at", F.explode(hashes if short else F.when(plain == template, F.array(plain)).otherwise(hashes)).alias("hash"))
    if not few and windows <= broadcast_hashes:
        spread = spread.join(F.broadcast(seeds.select("hash")), "hash", "left_semi")
    met = spread.join(seeds, "hash")
    if not few:
        texts = words.select(F.struct("doc_id", "words_key").alias("document"), "words")
        met = met.withColumn("document", F.struct("doc_id", "words_key")).join(texts, "document")
    passages = met.select("doc_id", "item_key", _beside(F.col("at") - F.col("item_at")).alias("passage")).distinct()
    # A word put in or left out moves the rest of an item, so its windows may lie in several passages.
    found = passages.join(items, "item_key").withColumn("covered", _covered(window)).select(
        "doc_id", "item_key", "item_windows", "covered.apart", F.explode("covered.windows").alias("item_at"))
    found = (found.groupBy("doc_id", "item_key", "item_windows", "apart").agg(F.count_distinct("item_at").alias("found"))
             .groupBy("doc_id", "item_key").agg(F.max(F.col("found") / F.col("item_windows")).alias("coverage")).where(F.col("coverage") >= similarity))
    return found.join(listed.select("item_id", "item_key"), "item_key").groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    leaks = find_leaks(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(leaks, doc_id, "left_anti").select(*docs.columns)
