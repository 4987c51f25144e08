"""A positional inverted index over documents, with phrase and proximity search. Only built-in functions are used.

The index is partitioned by document, as in a search engine, so building it needs no shuffle and stop words do not
become hot keys. Posting lists are retrieved with a join and need not be sorted, so each task streams out its postings
and holds only one document's words in memory. A search starts from the rarest term of each phrase and intersects its
posting list with those of the next rarest, each shifted by the term's offset in the phrase. The long posting lists of
common words are filtered out in the scan stage. The few remaining candidates are verified against the document's words,
so hash collisions cannot produce false matches.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from turnfold.llm.documents import identity, materialize_lookup
from turnfold.llm.expressions import sanitize_text
from turnfold.operators.joins import broadcast_if_small
from turnfold.workspace import materialize

# Matches everything except non-alphanumeric ASCII. The characters are listed individually because Java checks those
# with a lookup table, whereas it tests ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only A-Z."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Return a (``term``, ``doc``, ``position``) posting for every word, to be stored and reused across searches."""
    keyed_docs = docs.select(
        xxhash64(identity()).alias("doc"), sanitize_text().alias("text")
    )
    words = keyed_docs.select(
        "doc", posexplode(tokenize_words(col("text"))).alias("position", "word")
    )
    return words.select(xxhash64("word").alias("term"), "doc", "position")


def find_phrases(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    num_anchors: int = 3,
) -> DataFrame:
    """Find every in-order occurrence of the words of each ``phrase``, allowing up to ``slop`` intervening words.

    ``index`` is the stored ``build_inverted_index`` output for ``docs``, and ``num_anchors`` is the number of posting
    lists to intersect. Each match has the document's ``identity``, the ``phrase``, the word positions ``start`` and
    ``end`` (exclusive) and the number of ``extra_words``. Only the shortest match per start position is returned, and
    duplicate rows or phrases do not produce duplicate matches.
    """
    keyed_phrases = (
        phrases.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    keyed_phrases = materialize(keyed_phrases.where(size("phrase") > 0))
    candidates = materialize(
        _intersect_postings(
            index,
            materialize(_select_anchor_terms(index, keyed_phrases, num_anchors)),
            slop,
            num_anchors,
        )
    )
    candidates_by_doc = (
        candidates.withColumn("start", explode(sequence(col("base") - slop, "base")))
        .join(broadcast_if_small(keyed_phrases), "phrase_id")
        .groupBy("doc")
        .agg(collect_set(struct("phrase", "start")).alias("places"))
    )
    candidate_docs = (
        docs.select(
            identity().alias("identity"), xxhash64(identity()).alias("doc"), "text"
        )
        .join(materialize_lookup(candidates.select("doc").distinct()), "doc", "semi")
        .dropDuplicates(["identity"])
    )
    match_results = transform(
        array(tokenize_words(sanitize_text())),
        lambda words: transform(
            "places", lambda candidate: _match_phrase(words, candidate, slop)
        ),
    )
    matches = (
        candidate_docs.join(candidates_by_doc, "doc")
        .select("identity", inline(flatten(match_results)))
        .dropna(subset="end")
    )
    return matches.withColumn("extra_words", col("end") - col("start") - size("phrase"))


def _select_anchor_terms(
    index: DataFrame, phrases: DataFrame, num_anchors: int
) -> DataFrame:
    """Return each phrase's rarest terms and their offsets. Phrases with a term missing from the index are dropped."""
    terms = phrases.select("phrase_id", posexplode("phrase").alias("offset", "word"))
    terms = terms.withColumn("term", xxhash64("word"))
    term_counts = (
        index.join(materialize_lookup(terms.select("term").distinct()), "term", "semi")
        .groupBy("term")
        .count()
    )
    terms_by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
    anchors = F.slice(terms_by_frequency, 1, num_anchors).alias("anchors")
    phrase_anchors = (
        terms.join(materialize_lookup(term_counts), "term", "left")
        .groupBy("phrase_id")
        .agg(anchors)
    )
    return phrase_anchors.where(col("anchors")[0]["count"].isNotNull())


def _intersect_postings(
    index: DataFrame, phrase_anchors: DataFrame, slop: int, num_anchors: int
) -> DataFrame:
    """Return the start positions (``base``) implied by each phrase's rarest term where its other anchors also match."""
    anchor_terms = phrase_anchors.select(
        explode("anchors.term").alias("term")
    ).distinct()
    postings = materialize(index.join(materialize_lookup(anchor_terms), "term", "semi"))
    lead_anchor = col("anchors")[0]
    candidates = postings.join(
        broadcast_if_small(phrase_anchors), col("term") == lead_anchor["term"]
    )
    # Candidates are shuffled and sorted for each posting list, so keep a few scalars instead of the anchors array.
    probe_cols = {"base": col("position") - lead_anchor["offset"]}
    for rank in range(1, num_anchors):
        anchor = coalesce(get("anchors", rank), lead_anchor)
        # Intervening words can only move a term away from the lead anchor, never towards it.
        signed_slop = slop * signum(anchor["offset"] - lead_anchor["offset"]).cast(
            "int"
        )
        probe_cols |= {
            f"term_{rank}": anchor["term"],
            f"offset_{rank}": anchor["offset"],
            f"leeway_{rank}": signed_slop,
        }
    candidates = candidates.withColumns(probe_cols).select(
        "phrase_id", "doc", *probe_cols
    )
    for rank in range(1, num_anchors):
        exact_position = col("base") + col(f"offset_{rank}")
        positions = sequence(exact_position, exact_position + col(f"leeway_{rank}"))
        probes = candidates.withColumns(
            {"term": col(f"term_{rank}"), "position": explode(positions)}
        )
        candidates = probes.join(postings, ["doc", "position", "term"], "semi").drop(
            "term", "position"
        )
    return candidates.select("phrase_id", "doc", "base")


def _match_phrase(words: Column, candidate: Column, slop: int) -> Column:
    """Return the candidate with the ``end`` of its shortest match, or a null ``end`` if it does not match."""
    phrase = candidate["phrase"]
    start = candidate["start"]

    def match_next_word(prev_pos: Column, offset: Column) -> Column:
        next_positions = [prev_pos + 1 + gap for gap in range(slop + 1)]
        matches = [
            when(
                (pos <= start + offset + slop) & (get(words, pos) == phrase[offset]),
                pos,
            )
            for pos in next_positions
        ]
        return when(offset == 0, when(get(words, start) == phrase[0], start)).otherwise(
            coalesce(*matches)
        )

    last_pos = aggregate(sequence(lit(0), size(phrase) - 1), start, match_next_word)
    return struct(
        phrase.alias("phrase"), start.alias("start"), (last_pos + 1).alias("end")
    )
