"""PII pseudonymization: replace real values with realistic surrogates. No Python code runs on the executors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from creditloom.llm.documents import StagedTable, to_keyed_rows, row_key
from creditloom.llm.pii_patterns import (
    has_mentions,
    mention_pattern,
    extract_name_words,
    parse_mention,
)
from creditloom.llm.surrogates import (
    assign_surrogates,
    normalize_entity,
    match_mention_format,
)
from creditloom.sources.workspace import stage


def pseudonymize_pii(docs: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace PII in ``text``, and add or overwrite ``pii_kinds`` with the kind of each replaced mention, in order.

    Detects email and IP addresses, phone, card, account and national ID numbers, access keys, assigned secrets, and
    names that follow a title or start with a known given name. Surrogates preserve the entity's type, format, script
    and gender, and have valid check digits. All mentions of an entity in the corpus get the same surrogate regardless
    of spacing or case, and distinct entities get distinct surrogates.

    ``secret`` is the key for surrogate generation. It defaults to a digest of the affected documents, which is
    deterministic but changes with the corpus. Mentions stay in the shared scratch directory until the application ends.

    Returns one row per input row, including null IDs and duplicates, and preserves all other columns. Texts that are
    null, empty or free of PII are unchanged. When formats overlap, the leftmost match takes precedence, then the
    first listed format. Empty input gives an empty result.
    """
    text = col("text")
    pii_docs = docs.where(has_mentions(text)).select(
        row_key(), "text", extract_name_words(text).alias("names")
    )
    matches = regexp_extract_all(text, mention_pattern(col("names")), 0)
    matches_df = stage(
        pii_docs.select("key", "names", matches.alias("found")).distinct()
    )
    if secret is None:
        secret = str(
            tuple(
                matches_df.agg(
                    *(bit_xor(xxhash64(lit(salt), "key")) for salt in range(4))
                ).first()
            )
        )

    # Store a text's name words only on its first mention.
    mentions = matches_df.select(
        "key", "names", posexplode("found").alias("number", "mention")
    )
    mentions = mentions.withColumns(
        {
            "names": when(col("number") == 0, col("names")),
            "parsed": parse_mention(col("mention")),
        }
    )
    kind = col("parsed.kind")
    prefix = col("parsed.lead")
    mentions = mentions.withColumn("value", substr("mention", length(prefix) + 1)).drop(
        "mention"
    )
    entity_key = struct(
        kind.alias("kind"), normalize_entity(kind, col("value")).alias("entity")
    )
    mentions = stage(mentions.withColumn("identity", entity_key))

    lookup = assign_surrogates(mentions.select("identity.*"), secret)
    lookup = replace(
        lookup,
        table=lookup.table.select(
            struct("kind", "entity").alias("identity"), "surrogate"
        ),
    )
    replacement = concat(
        prefix, match_mention_format(kind, col("value"), col("surrogate"))
    )
    edit = struct("number", kind.alias("kind"), replacement.alias("written"))
    edits = lookup.join_to(mentions, "identity").groupBy("key")
    edits = edits.agg(
        F.max("names").alias("names"), sort_array(collect_list(edit)).alias("edits")
    )
    edits = StagedTable.stage(
        edits,
        octet_length("names") + octet_length(to_json("edits")) + 32 * size("edits"),
    )

    segments = split("row.text", mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(
            segments,
            "edits.written",
            lambda segment, repl: concat_ws("", segment, repl),
        ),
        "",
    )
    row = col("row").withField(
        "text", when(col("edits").isNull(), col("row.text")).otherwise(rewritten)
    )
    row = row.withField("pii_kinds", coalesce("edits.kind", array()))
    return (
        edits.join_to_texts(to_keyed_rows(docs), "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
