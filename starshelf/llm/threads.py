"""Reconstruct chat conversations from quoted email or forum messages, using only DataFrame functions.

A message's lines are grouped into quote levels by their leading ``>`` markers. Each level is normalised and hashed
in four ways: together with the level that it quotes, on its own, per sentence, and as token n-grams. This matches a
quote to its original even if it was re-wrapped or trimmed mid-sentence, and disambiguates identical replies by the
text that they quote.

Most replies quote their parent in full and are linked by two hashes. Only the remaining replies are matched on
sentences, fragments and deeper levels, which make up most of the text of a long thread.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    bit_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from starshelf.operators.asof import asof_join
from starshelf.operators.chains import resolve_chain_ends
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import (
    materialize,
    release,
    short_lived_shuffles,
    replace_stage,
)
from starshelf.sources.sizes import will_be_broadcast

MAX_TURNS = 256
# Shorter sentences and lines are common, so they get a weight of 1 instead of their length.
MIN_SENTENCE_CHARS = 20
WINDOW_TOKENS = 3
# Caps the Bloom filter size. A fuller filter only passes more false positives to the exact join.
MAX_FILTER_WORDS = 2**20
DEFAULT_ROLE = "user"

# The end of a line such as "On Monday, Kim wrote:", in English, German, French or Spanish.
_ATTRIBUTION = r"(wrote|writes|schrieb|a écrit|escribió) ?: *$"
_QUOTE_MARKS = " \t>"
_SENTENCE_END = r" (?<=[.!?] )|(?<=[。！？｡．]) ?"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
# A token is a word, a punctuation mark, or a single character from the scripts above.
_TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+|\S"
# Match ranks, from the weakest evidence to the strongest.
_FRAGMENT, _SENTENCE, _WHOLE, _IN_CONTEXT = range(4)
_PASSAGE = ["scope", "hash"]
_LEVEL = ["message", "depth"]
_PIECE = ["rank", "piece", "weight"]


def reconstruct_conversations(
    messages: DataFrame,
    id_column: str = "message_id",
    time_column: str = "sent_at",
    role_column: str = "role",
    text_column: str = "text",
    scope_column: str | None = None,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Group messages into conversations in reply order, with quotes removed. Each message belongs to exactly one.

    A message's earliest reply continues its conversation; any other reply starts a new one. The result has one row
    per ``conversation_id`` (the first message's id) and ``part`` of up to ``max_turns`` messages. Each row contains
    ``reply_to`` (the message that the part replies to), ``messages`` (structs of ``id``, ``role`` and ``content``)
    and their ChatML ``text``.

    Null text is treated as empty and a null role defaults to ``user``. Rows are deduplicated by id, keeping the
    smallest role and content. Rows with a null id cannot be referenced and are dropped. See
    :func:`find_reply_links` for how replies are detected.
    """
    links = find_reply_links(
        messages, id_column, time_column, text_column, scope_column
    )
    first_replies = links.groupBy(col("parent_id").alias("next")).agg(
        F.min(struct("time", "id")).alias("reply")
    )
    with short_lived_shuffles(messages.sparkSession):
        chains = resolve_chain_ends(
            first_replies.select(col("reply.id").alias("node"), "next")
        )
    chains = chains.withColumnRenamed("node", "id")

    role = coalesce(col(role_column).cast("string"), lit(DEFAULT_ROLE))
    parsed = messages.select(
        col(id_column).alias("id"),
        role.alias("role"),
        _parse_lines(text_column).alias("lines"),
    )
    turn = struct(
        "role",
        _extract_unquoted_text(_drop_attribution_lines(col("lines"))).alias("content"),
    )
    turns = parsed.filter(col("id").isNotNull()).select("id", turn.alias("turn"))
    turns = (
        turns.groupBy("id")
        .agg(F.min("turn").alias("turn"))
        .join(links, "id", "left")
        .join(chains, "id", "left")
    )

    turn_idx = coalesce("steps", lit(0))
    parts = turns.groupBy(
        coalesce("end", "id").alias("conversation_id"),
        floor(turn_idx / max_turns).alias("part"),
    )
    sorted_turns = sort_array(
        collect_list(struct(turn_idx.alias("place"), "id", "turn.role", "turn.content"))
    )
    conversations = parts.agg(
        F.min(when(turn_idx % max_turns == 0, col("parent_id"))).alias("reply_to"),
        transform(sorted_turns, lambda message: message.dropFields("place")).alias(
            "messages"
        ),
    )
    return conversations.withColumn(
        "text", array_join(transform("messages", _format_chat_turn), "")
    )


def find_reply_links(
    messages: DataFrame,
    id_column: str = "message_id",
    time_column: str = "sent_at",
    text_column: str = "text",
    scope_column: str | None = None,
) -> DataFrame:
    """Return ``id``, ``time`` and ``parent_id`` for each message that quotes an earlier one in the same scope.

    Candidates are earlier messages in the scope (such as a mailing list) whose unquoted text contains a quoted
    passage. The shallowest level with a match determines the parent. Within it, a message quoted together with the
    text it replied to ranks first, then one quoted in full, then the one with the most text in matching pieces.
    Ties go to the latest message. Messages are ordered by time (nulls first) and id, so links never form a cycle.

    A piece is a sentence or a fragment (the part of a sentence on one quoted line). A fragment matches a message
    that contains all its n-grams. Short pieces have a low weight: on their own they must reach the weight of one
    long piece or of half the level's fragments, so a greeting quoted from a missing parent creates no false link.
    """
    scope = col(scope_column) if scope_column else lit(None)
    message = struct(col(time_column).alias("time"), col(id_column).alias("id"))
    parsed = messages.filter(col(id_column).isNotNull()).select(
        message.alias("message"),
        xxhash64(scope).alias("scope"),
        _parse_lines(text_column).alias("lines"),
    )
    parsed = parsed.withColumn(
        "lines", F.filter(_drop_attribution_lines(col("lines")), _has_words)
    )

    with short_lived_shuffles(messages.sparkSession):
        whole_passages = materialize(
            _extract_passages(
                parsed, F.slice(_depths(col("lines")), 1, 3), _outer_level_passages
            )
        )
        quotes = whole_passages.filter("depth > 0")
        originals = whole_passages.filter("depth = 0")
        matches = _match_latest_originals(quotes, originals)
        links = materialize(_select_best_originals(matches))
        unlinked = materialize(
            quotes.select("message.id", "scope")
            .join(links, "id", "left_anti")
            .distinct()
        )
        release(matches)
        if not unlinked.isEmpty():
            links = links.union(_find_links_by_any_passage(parsed, unlinked, originals))
        release(whole_passages, unlinked)
    return links


def _find_links_by_any_passage(
    parsed: DataFrame, unlinked: DataFrame, whole_originals: DataFrame
) -> DataFrame:
    """Find reply links for the ``unlinked`` ids by matching on all their quote levels, sentences and fragments."""
    unlinked_messages = parsed.join(
        unlinked.select("id"), col("message.id") == col("id"), "left_semi"
    )
    depths = array_remove(_depths(col("lines")), 0)
    quotes = materialize(
        _extract_passages(
            unlinked_messages,
            depths,
            _whole_level_passages,
            _sentence_passages,
            _fragment_passages,
        )
    )
    whole_matches = _match_latest_originals(
        quotes.filter(col("rank") > _SENTENCE).drop("piece"), whole_originals
    )

    # Partial matches at or beyond the depth of the first whole-level match cannot change the result.
    min_match_depths = whole_matches.groupBy("message").agg(
        F.min("depth").alias("decided")
    )
    partial_quotes = quotes.filter(col("rank") <= _SENTENCE).join(
        min_match_depths, "message", "left"
    )
    partial_quotes = (
        partial_quotes.filter("decided IS NULL OR depth < decided")
        .drop("decided")
        .repartition("message")
        .distinct()
    )
    piece_window = Window.partitionBy(*_LEVEL, *_PIECE)
    partial_quotes = partial_quotes.withColumns(
        {
            "size": count("*").over(piece_window),
            "lowest": F.min("hash").over(piece_window),
        }
    )
    fragment_weight = when(
        (col("rank") == _FRAGMENT) & (col("hash") == col("lowest")), col("weight")
    )
    half_weight = F.sum(fragment_weight).over(Window.partitionBy(*_LEVEL)) / 2
    partial_quotes = materialize(
        partial_quotes.withColumn(
            "needed", least(half_weight, lit(MIN_SENTENCE_CHARS))
        ).drop("lowest")
    )

    scopes = materialize(partial_quotes.select("scope").distinct())
    # Other scopes cannot contain a match. Filtering them out saves parsing, but is not worth shuffling the texts.
    if will_be_broadcast(scopes):
        parsed = parsed.join(scopes, "scope", "left_semi")
    partial_matches = _find_partial_matches(
        partial_quotes,
        _extract_passages(
            parsed, lit([0]), _sentence_passages, _sliding_window_passages
        ),
    )
    links = materialize(
        _select_best_originals(
            whole_matches.drop(*_PASSAGE).unionByName(partial_matches)
        )
    )
    release(quotes, whole_matches, partial_quotes, scopes, partial_matches)
    return links


def _find_partial_matches(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Materialize each ``original`` that could be a quote level's best match, with its total matching ``weight``.

    A piece matches if all ``size`` of its passages do, and an original must reach the ``needed`` weight.

    The latest message containing the level's rarest passage is scored first. If it matches every piece that any
    earlier message could, it is the best match. Otherwise all candidates are scored, except those that match only
    the most frequent pieces, whose combined weight is lower. This keeps signatures from causing a join explosion.
    """
    quote_keys = materialize(quotes.select(*_PASSAGE).distinct())
    prefiltered = materialize(
        originals.select("message", *_PASSAGE).filter(
            _build_passage_prefilter(quote_keys)
        )
    )
    postings = replace_stage(
        prefiltered,
        skew_join(prefiltered, quote_keys, _PASSAGE, "left_semi").distinct(),
    )
    original_postings = postings.withColumnRenamed("message", "original")
    passage_stats = postings.groupBy(*_PASSAGE).agg(
        count("*").alias("n_owners"), F.min("message").alias("earliest")
    )
    matched_quotes = materialize(
        skew_join(quotes, passage_stats, _PASSAGE)
        .filter("earliest < message")
        .drop("earliest")
    )
    rarest_passage = F.min(struct("n_owners", *_PASSAGE)).alias("rarest")

    def select_fully_matched_pieces(passages: DataFrame, *extra_keys: str) -> DataFrame:
        pieces = passages.groupBy(*_LEVEL, *_PIECE, *extra_keys, "needed", "size").agg(
            count("*").alias("found"), rarest_passage
        )
        return pieces.filter("found = size").select(
            *_LEVEL, *_PIECE, *extra_keys, "needed", "rarest.*"
        )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        pairs = candidates.select(*_LEVEL, "original").join(matched_quotes, _LEVEL)
        matched_pieces = select_fully_matched_pieces(
            pairs.join(original_postings, ["original", *_PASSAGE], "left_semi"),
            "original",
        )
        return matched_pieces.groupBy(*_LEVEL, "original", "needed").agg(
            F.sum("weight").alias("weight")
        )

    pieces = select_fully_matched_pieces(matched_quotes.repartition(*_LEVEL))
    initial_candidates = _match_latest_originals(
        pieces.groupBy(*_LEVEL).agg(rarest_passage).select(*_LEVEL, "rarest.*"),
        postings,
    )
    initial_matches = materialize(
        score_candidates(initial_candidates).filter("weight >= needed")
    )

    level_window = Window.partitionBy(*_LEVEL)
    frequency_window = level_window.orderBy(desc("n_owners"), *_PIECE)
    weight_sums = {
        "total": F.sum("weight").over(level_window),
        "so_far": F.sum("weight").over(frequency_window),
    }
    pieces = pieces.join(
        initial_matches.select(*_LEVEL, col("weight").alias("guessed")), _LEVEL, "left"
    ).withColumns(weight_sums)
    probe_pieces = pieces.filter(
        "coalesce(guessed, 0) < total AND greatest(guessed, needed) <= so_far"
    )
    extra_candidates = skew_join(
        probe_pieces, original_postings, _PASSAGE, keys_from=matched_quotes
    ).filter("original < message")
    matches = initial_matches.unionByName(
        score_candidates(
            extra_candidates.select(*_LEVEL, "original").distinct()
        ).filter("weight >= needed")
    )
    matches = materialize(matches.drop("needed").withColumn("rank", lit(_SENTENCE)))
    release(quote_keys, postings, matched_quotes, initial_candidates, initial_matches)
    return matches


def _build_passage_prefilter(quote_keys: DataFrame) -> Column:
    """Build a Bloom filter predicate from the quoted passage keys, to drop most n-grams before any shuffle."""
    n_words = min(quote_keys.count() + 1, MAX_FILTER_WORDS)
    word_idx = pmod(xxhash64(*_PASSAGE), lit(n_words)).cast("int")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    zero_words = quote_keys.sparkSession.range(n_words).select("id", lit(0))
    words = quote_keys.select(word_idx.alias("place"), bit_mask.alias("bits")).union(
        zero_words
    )
    words = words.groupBy("place").agg(bit_or("bits").alias("bits"))
    bitset = words.select(sort_array(collect_list(struct("place", "bits")))["bits"])
    return get(bitset.scalar(), word_idx).bitwiseAND(bit_mask) != 0


def _extract_passages(
    parsed: DataFrame, depths: Column, *extractors: Callable[[Column], Column]
) -> DataFrame:
    """Apply the extractors to each ``message``'s levels at the given depths and return one row per passage."""

    def build_level(depth: Column) -> Column:
        lines = F.filter("lines", lambda line: line["depth"] == depth)["words"]
        level_hash = _normalised_hash(array_join(lines, " "))
        return struct(
            depth.alias("depth"), lines.alias("lines"), level_hash.alias("hash")
        )

    with_levels = parsed.select(
        "message", "scope", transform(depths, build_level).alias("levels")
    )
    return with_levels.select(
        "message",
        "scope",
        inline(concat(*[extract(col("levels")) for extract in extractors])),
    )


def _match_latest_originals(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Join each quote to the latest earlier ``original`` with the same passage, and materialize the matches."""
    return asof_join(quotes, originals, _PASSAGE, "message", "original")


def _select_best_originals(matches: DataFrame) -> DataFrame:
    """Return ``id``, ``time`` and ``parent_id`` from each message's best match."""
    best_matches = matches.groupBy(col("message.id").alias("id")).agg(
        F.max(struct(-col("depth"), "rank", "weight", "original", "message")).alias(
            "best"
        )
    )
    return best_matches.select(
        "id", "best.message.time", col("best.original.id").alias("parent_id")
    )


def _parse_lines(text_column: str) -> Column:
    """Parse each line into its quote ``depth`` and ``words``, stripping quote markers. Unquoted lines are unchanged."""

    def parse_line(line: Column) -> Column:
        words = ltrim(line, lit(_QUOTE_MARKS))
        quote_prefix = left(line, octet_length(line) - octet_length(words))
        quoted = struct(
            length(_remove_spaces_and_tabs(quote_prefix)).alias("depth"),
            words.alias("words"),
        )
        unquoted = struct(lit(0).alias("depth"), line.alias("words"))
        return when(ltrim(line, lit(" \t")).startswith(">"), quoted).otherwise(unquoted)

    text = replace(coalesce(text_column, lit("")), lit("\r\n"), lit("\n"))
    return transform(split(text, "\n"), parse_line)


def _has_words(line: Column) -> Column:
    return ltrim(line["words"], lit(" \t")) != ""


def _drop_attribution_lines(lines: Column) -> Column:
    """Drop attribution lines that are followed by a deeper quote, either directly or after one blank line."""

    def is_attribution(line: Column, idx: Column) -> Column:
        next_line = get(lines, idx + 1)
        next_depth = when(_has_words(next_line), next_line["depth"]).otherwise(
            get(lines, idx + 2)["depth"]
        )
        precedes_quote = coalesce(next_depth, lit(0)) > line["depth"]
        return (
            precedes_quote
            & rtrim(line["words"]).endswith(":")
            & line["words"].rlike(_ATTRIBUTION)
        )

    return F.filter(lines, lambda line, idx: ~is_attribution(line, idx))


def _extract_unquoted_text(lines: Column) -> Column:
    return btrim(
        array_join(F.filter(lines, lambda line: line["depth"] == 0)["words"], "\n"),
        lit(" \t\n"),
    )


def _depths(lines: Column) -> Column:
    return sort_array(array_distinct(lines["depth"]))


def _remove_spaces_and_tabs(text: Column) -> Column:
    return replace(replace(text, lit(" ")), lit("\t"))


def _normalised_hash(words: Column) -> Column:
    """Hash text ignoring case and spacing, so re-wrapping has no effect, even in scripts that use no spaces."""
    return xxhash64(lower(_remove_spaces_and_tabs(words)))


def _build_passage_struct(
    level: Column,
    passage_hash: Column,
    rank: int,
    weight: Column | int = 0,
    piece: Column | int = 0,
) -> Column:
    fields = {
        "depth": level["depth"],
        "hash": passage_hash,
        "rank": rank,
        "weight": weight,
        "piece": piece,
    }
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _whole_level_passages(levels: Column) -> Column:
    """Return passages for each whole level: one combined with the level that it quotes, if any, and one on its own."""

    def extract_from_level(level: Column, idx: Column) -> Column:
        parent_hash = get(levels, idx + 1)["hash"]
        context_passage = when(
            parent_hash.isNotNull(),
            _build_passage_struct(
                level, xxhash64(level["hash"], parent_hash), _IN_CONTEXT
            ),
        )
        return array_compact(
            array(context_passage, _build_passage_struct(level, level["hash"], _WHOLE))
        )

    return flatten(transform(levels, extract_from_level))


def _outer_level_passages(levels: Column) -> Column:
    """Return the whole-level passages of a message's unquoted text and its shallowest quote."""
    min_quote_depth = coalesce(array_min(array_remove(levels["depth"], 0)), lit(0))
    return F.filter(
        _whole_level_passages(levels),
        lambda passage: passage["depth"] <= min_quote_depth,
    )


def _sentence_passages(levels: Column) -> Column:
    """Return one passage per distinct sentence in each level. Each sentence is its own piece."""

    def extract_from_level(level: Column) -> Column:
        def build_sentence_passage(words: Column, piece: Column) -> Column:
            return _build_passage_struct(
                level, _normalised_hash(words), _SENTENCE, _passage_weight(words), piece
            )

        return transform(
            array_distinct(_split_sentences(array_join(level["lines"], " "))),
            build_sentence_passage,
        )

    return flatten(transform(levels, extract_from_level))


def _fragment_passages(levels: Column) -> Column:
    """Return each fragment's n-gram passages as one piece. A fragment with too few tokens yields one shorter n-gram."""

    def extract_from_level(level: Column) -> Column:
        def extract_from_fragment(fragment: Column, piece: Column) -> Column:
            tokens = fragment["tokens"]
            weight = fragment["weight"]
            starts = sequence(lit(0), greatest(size(tokens) - WINDOW_TOKENS, lit(0)))
            hashes = transform(
                starts, lambda start: _hash_token_window(tokens, start, WINDOW_TOKENS)
            )
            return transform(
                hashes,
                lambda ngram_hash: _build_passage_struct(
                    level, ngram_hash, _FRAGMENT, weight, piece
                ),
            )

        def tokenize_fragment(words: Column) -> Column:
            return struct(
                _tokenize(words).alias("tokens"), _passage_weight(words).alias("weight")
            )

        fragments = array_distinct(flatten(transform(level["lines"], _split_sentences)))
        return flatten(
            transform(transform(fragments, tokenize_fragment), extract_from_fragment)
        )

    return flatten(transform(levels, extract_from_level))


def _sliding_window_passages(levels: Column) -> Column:
    """Return a passage for each n-gram of up to ``WINDOW_TOKENS`` in the first level, so any fragment can match."""

    def hash_all_ngrams(tokens: Column) -> Column:
        def hash_ngrams(width: int) -> Column:
            return transform(
                tokens, lambda _, start: _hash_token_window(tokens, start, width)
            )

        return array_distinct(concat(*map(hash_ngrams, range(1, WINDOW_TOKENS + 1))))

    hashes = flatten(
        transform(
            array(_tokenize(array_join(levels[0]["lines"], " "))), hash_all_ngrams
        )
    )
    return transform(
        hashes,
        lambda ngram_hash: _build_passage_struct(levels[0], ngram_hash, _FRAGMENT),
    )


def _split_sentences(words: Column) -> Column:
    return array_remove(
        split(trim(regexp_replace(words, r"\s{2,}|\t", " ")), _SENTENCE_END), ""
    )


def _tokenize(words: Column) -> Column:
    return regexp_extract_all(lower(words), lit(_TOKEN), 0)


def _hash_token_window(tokens: Column, start: Column, width: int) -> Column:
    """Hash ``width`` consecutive tokens, ignoring positions past the last token."""
    return xxhash64(*[get(tokens, start + offset) for offset in range(width)])


def _passage_weight(words: Column) -> Column:
    return when(length(words) >= MIN_SENTENCE_CHARS, length(words)).otherwise(1)


def _format_chat_turn(message: Column) -> Column:
    """Format a message as a ChatML turn, escaping embedded special tokens so that it cannot inject another turn."""
    body = replace(
        concat(message["role"], lit("\n"), message["content"]),
        lit("<|im_"),
        lit("<| im_"),
    )
    return concat(lit("<|im_start|>"), body, lit("<|im_end|>\n"))
