"""Code page detection for non-Unicode files, using naive Bayes over their non-ASCII bytes.

With the correct code page, these bytes decode to frequent letters of one language in plausible positions. With
the wrong one, they decode to rare letters, box-drawing characters, or uppercase letters in the middle of a word.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    exp,
    explode,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    when,
)

from quayside.functions.encoding import (
    LEGACY_ENCODING,
    to_byte_string,
    code_page_characters,
    detect_encoding,
)

# Lowercase non-ASCII letters of each language, most frequent first.
LETTERS_BY_LANGUAGE = {
    "portuguese": "ãçéáíóõêúâôàü",
    "spanish": "óíáéñúü",
    "french": "éèàêçîôùâûëïœ",
    "italian": "àèùòìé",
    "german": "üäöß",
    "nordic": "äåöøæé",
    "polish": "łęąóżśćńź",
    "czech": "íáěéýřžčšůúňťďó",
    "hungarian": "éáöőóíüúű",
    "turkish": "ıüşçğöâî",
    "russian": "оеаинтсрвлкмдпуяыьгзбчйхжшюцщэфъё",
    "greek": "αοτνιεκρπσμυςληάίέόδγήωχύώθφβξζψ",
}
_WESTERN_LANGUAGES = ("portuguese", "spanish", "french", "italian", "german", "nordic")
_CENTRAL_LANGUAGES = ("polish", "czech", "hungarian")
_NON_LATIN_LANGUAGES = ("russian", "greek")

# Candidate code pages and the languages each was designed for.
CODE_PAGES = {
    "windows-1252": _WESTERN_LANGUAGES,
    "cp850": _WESTERN_LANGUAGES,
    "mac-roman": _WESTERN_LANGUAGES,
    "windows-1250": _CENTRAL_LANGUAGES,
    "iso-8859-2": _CENTRAL_LANGUAGES,
    "cp852": _CENTRAL_LANGUAGES,
    "windows-1254": ("turkish",),
    "windows-1251": ("russian",),
    "koi8-r": ("russian",),
    "cp866": ("russian",),
    "windows-1253": ("greek",),
}

# Non-ASCII symbols that occur in business text of any language.
_COMMON_SYMBOLS = "\N{NO-BREAK SPACE}ºª°–—“”‘’«»…€£§·¿¡№"

# Probability that a non-ASCII character is lowercase, uppercase or a symbol, given the preceding character's class.
_CHAR_CLASS_TRANSITIONS = {
    "small": (0.95, 0.004, 0.045),
    "capital": (0.5, 0.4, 0.099),
    "non_ascii": (0.87, 0.1, 0.029),
    "other": (0.45, 0.2, 0.349),
}
_UNEXPECTED_CHAR_PROBABILITY = 1e-5

# Class distribution of the character preceding a non-ASCII one, for Latin and non-Latin scripts.
_LATIN_CONTEXTS = {"small": 0.6, "capital": 0.1, "non_ascii": 0.15, "other": 0.15}
_NON_LATIN_CONTEXTS = {
    "small": 0.005,
    "capital": 0.005,
    "non_ascii": 0.8,
    "other": 0.19,
}

# Prior odds of the default legacy encoding against each other candidate.
_DEFAULT_PRIOR_ODDS = 4


def with_code_page(
    files: DataFrame,
    contents: DataFrame,
    key: str,
    code_pages: Sequence[str],
    is_legacy: Column | bool = False,
) -> DataFrame:
    """Add the `code_page` of each file, unless the column already exists or `code_pages` is empty.

    A single code page applies to all files. Given several, each non-Unicode file gets the most likely one, inferred
    from the `content` of the rows in `contents` that match its `key`.
    """
    if not code_pages or "code_page" in files.columns:
        return files
    if len(code_pages) == 1:
        return files.withColumn("code_page", lit(code_pages[0]))
    legacy_df = contents.filter(
        (detect_encoding(col("content")) == LEGACY_ENCODING) | is_legacy
    )
    legacy_df = legacy_df.filter(~detect_encoding(col("content")).startswith("utf-16"))
    predictions = guess_code_pages(
        legacy_df.select(col(key).alias("file_id"), "content"), code_pages
    )
    return files.join(
        predictions.select(col("file_id").alias(key), "code_page"), key, "left"
    )


def guess_code_pages(
    files: DataFrame, candidates: Sequence[str] = tuple(CODE_PAGES)
) -> DataFrame:
    """Return the most likely `code_page` and `language` for each `file_id` whose `content` has a non-ASCII byte.

    `confidence` is that code page's posterior probability, `runner_up` is the second most likely candidate,
    and `evidence_bytes` is the number of non-ASCII bytes, all of which contribute to the score.
    """
    # The broadcast weights table is bounded: 4 contexts x 128 bytes x the (code page, language) pairs above.
    scores = (
        _count_bytes_by_context(files)
        .join(
            broadcast(_build_byte_weights(files.sparkSession, candidates)),
            ["context", "byte"],
        )
        .groupBy("file_id", "code_page", "language", "log_prior")
        .agg(
            F.sum(col("count") * col("log_chance")).alias("fit"),
            F.sum("count").alias("evidence_bytes"),
        )
        .withColumn("score", col("log_prior") + col("fit"))
    )
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("file_id")))
    code_page_odds = (
        scores.withColumn("odds", odds)
        .groupBy("file_id", "evidence_bytes", "code_page")
        .agg(
            F.sum("odds").alias("odds"),
            F.max(struct("odds", "language"))["language"].alias("language"),
        )
    )
    ranking = sort_array(
        collect_list(
            struct(F.round("odds", 12).alias("odds"), "code_page", "language")
        ),
        False,
    )
    ranked_df = code_page_odds.groupBy("file_id", "evidence_bytes").agg(
        ranking.alias("ranking"), F.sum("odds").alias("all_odds")
    )
    best = col("ranking")[0]
    runner_up = get("ranking", 1)
    return ranked_df.select(
        "file_id",
        best["code_page"].alias("code_page"),
        F.round(best["odds"] / col("all_odds"), 6).alias("confidence"),
        best["language"].alias("language"),
        runner_up["code_page"].alias("runner_up"),
        "evidence_bytes",
    )


def _count_bytes_by_context(files: DataFrame) -> DataFrame:
    byte_string = concat(lit(" "), to_byte_string(col("content")))
    byte_pairs = regexp_extract_all(byte_string, lit(r"(?s)[\x80-\xFF](?<=(..))"))
    pairs_df = files.select("file_id", explode(byte_pairs).alias("pair"))
    previous_byte = F.ascii("pair")
    context = (
        when(previous_byte >= 0x80, "non_ascii")
        .when(previous_byte.between(ord("a"), ord("z")), "small")
        .when(previous_byte.between(ord("A"), ord("Z")), "capital")
        .otherwise("other")
    )
    return pairs_df.groupBy(
        "file_id",
        context.alias("context"),
        F.ascii(substring("pair", 2, 1)).alias("byte"),
    ).count()


def _get_languages(code_page: str) -> Sequence[str]:
    """Return a code page's languages. For an unlisted one, use those with at most two unsupported letters, or else all."""
    characters = set(code_page_characters(code_page).values())
    supported = [
        language
        for language, letters in LETTERS_BY_LANGUAGE.items()
        if len(set(letters) - characters) <= 2
    ]
    return CODE_PAGES.get(code_page) or supported or list(LETTERS_BY_LANGUAGE)


def _build_byte_weights(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    weights = [
        {
            "code_page": code_page,
            "language": language,
            "log_prior": math.log(
                (_DEFAULT_PRIOR_ODDS if code_page == LEGACY_ENCODING else 1)
                / len(languages)
            ),
            "context": context,
            "byte": byte,
            "log_chance": math.log(_char_probability(char, context, language)),
        }
        for code_page, languages in zip(candidates, map(_get_languages, candidates))
        for byte, char in code_page_characters(code_page).items()
        for language in languages
        for context in _CHAR_CLASS_TRANSITIONS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(weights))


def _char_probability(char: str, context: str, language: str) -> float:
    """Return the joint probability of non-ASCII `char` and its `context`, given the language."""
    letters = LETTERS_BY_LANGUAGE[language]
    p_lower, p_upper, p_symbol = _CHAR_CLASS_TRANSITIONS[context]
    if char.lower() in letters:
        # Assume letter frequency decreases linearly with rank.
        frequency = (len(letters) - letters.index(char.lower())) / math.comb(
            len(letters) + 1, 2
        )
        p_given_context = frequency * (p_lower if char in letters else p_upper)
    else:
        p_given_context = (
            p_symbol / len(_COMMON_SYMBOLS)
            if char in _COMMON_SYMBOLS
            else _UNEXPECTED_CHAR_PROBABILITY
        )
    return (
        p_given_context
        * (
            _NON_LATIN_CONTEXTS if language in _NON_LATIN_LANGUAGES else _LATIN_CONTEXTS
        )[context]
    )
