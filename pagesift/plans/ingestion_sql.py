"""DuckDB reference queries for the ``ingestion`` jobs."""

from pagesift.plans.ingestion import DUMP_QUERY
from pagesift.plans.sql_fragments import (
    analyzed,
    single_query_terms,
    postings,
    scores,
    terms,
    tokens,
    top_k,
)

_JSON_FOLDERS = "folder IN ('input', 'input2', 'input3')"

_JSON_FILES = """(WITH
    parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS dump FROM dump_files WHERE folder != 'xml'),
    listed AS (SELECT *, json_extract(dump, '$.mediawiki.page[*]') AS pages FROM parsed)
    SELECT *, coalesce(json_type(dump) = 'OBJECT', false)
        AND coalesce(json_type(dump, '$.mediawiki'), 'NULL') IN ('OBJECT', 'NULL')
        AND coalesce(json_type(dump, '$.mediawiki.page'), 'NULL') IN ('ARRAY', 'NULL')
        AND len(list_filter(pages, lambda p: json_type(p, '$.id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0 AS good
    FROM listed)"""

_JSON_ENTRIES = f"""(SELECT folder, file_path, arrived_at, (page ->> '$.id')::BIGINT AS id, page ->> '$.title' AS title,
        coalesce(page ->> '$.revision.text.content',
                 CASE WHEN folder = 'legacy' THEN page ->> '$.revision.text.__text' END) AS content
    FROM (SELECT folder, file_path, arrived_at, unnest(pages) AS page FROM {_JSON_FILES} WHERE good))"""


def json_pages(condition: str) -> str:
    """Return a subquery for pages from valid JSON files that have a non-null id and satisfy ``condition``."""
    return f"(SELECT * FROM {_JSON_ENTRIES} WHERE id IS NOT NULL AND {condition})"


def _xml_text(element: str, tag: str) -> str:
    """Return SQL that extracts and unescapes a child element's text. XML comments and CDATA are not supported."""
    raw = f"regexp_extract({element}, '(?s)<{tag}(?: [^>]*)?>(.*?)</{tag}>', 1)"
    decoded = """CASE WHEN p LIKE '&#x%' THEN chr(('0' || p[3:-2])::INT) WHEN p LIKE '&#%' THEN chr(p[3:-2]::INT)
        ELSE coalesce(MAP {'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"', '&apos;': ''''}[p], p) END"""
    fragments = f"list_transform(regexp_extract_all({raw}, '&[^;]+;|[^&]+'), lambda p: {decoded})"
    return f"CASE WHEN regexp_matches({element}, '<{tag}[ />]') THEN coalesce(array_to_string({fragments}, ''), '') END"


_XML_PAGES = f"""(SELECT * FROM (
    SELECT folder, file_path, arrived_at,
        try_cast(regexp_extract(regexp_replace(page, '(?s)<revision>.*</revision>', ''), '<id>(.*?)</id>', 1)
            AS BIGINT) AS id,
        {_xml_text("page", "title")} AS title, {_xml_text("page", "text")} AS content
    FROM (SELECT *, unnest(regexp_extract_all(body, '(?s)<page>.*?</page>')) AS page
        FROM dump_files WHERE folder = 'xml'))
    WHERE id IS NOT NULL)"""


def _folder_hits(folder: str, query: str) -> str:
    return top_k(
        scores(
            analyzed(json_pages(f"folder = '{folder}'"), tokens()),
            single_query_terms(query, tokens()),
            "compat",
        )
    )


def _scores_by_folder(condition: str) -> str:
    pages = f"(SELECT {{'folder': folder, 'id': id}} AS id, {terms()} AS words FROM {json_pages(condition)})"
    return f"SELECT id.folder AS folder, id.id AS id, score FROM {scores(pages, single_query_terms(DUMP_QUERY, terms()))}"


_NEWEST_FIRST = (
    "arrived_at DESC, file_path DESC, content DESC NULLS LAST, title DESC NULLS LAST"
)

INGEST_JSON_DUMPS = (
    f"SELECT folder, id, title, content FROM {json_pages(_JSON_FOLDERS)}"
)

INGEST_LEGACY_JSON_DUMPS = (
    f"""SELECT id, title, content FROM {json_pages("folder = 'legacy'")}"""
)

INGEST_XML_DUMPS = f"SELECT id, title, content FROM {_XML_PAGES}"

VALIDATE_DUMPS = f"""WITH
    files AS (SELECT folder, count(*) AS n_files, count(*) FILTER (NOT good) AS n_bad_files,
        count(*) FILTER (good AND len(pages) = 0) AS n_pageless_files
            FROM {_JSON_FILES} WHERE {_JSON_FOLDERS} GROUP BY ALL),
    entries AS MATERIALIZED {_JSON_ENTRIES},
    ids AS (SELECT folder, count(*) AS n, count(DISTINCT [title, content]) AS versions
        FROM entries WHERE id IS NOT NULL GROUP BY folder, id)
    SELECT *,
        (SELECT count(*) FROM entries WHERE folder = f.folder) AS n_pages,
        (SELECT count(*) FROM entries WHERE folder = f.folder AND id IS NULL) AS n_null_ids,
        (SELECT count(*) FROM entries WHERE folder = f.folder AND content IS NULL) AS n_null_content,
        (SELECT count(*) FROM ids WHERE folder = f.folder AND n > 1) AS n_repeated_ids,
        (SELECT count(*) FROM ids WHERE folder = f.folder AND versions > 1) AS n_conflicting_ids
    FROM files f"""

CONSOLIDATE_DUMPS = f"""WITH
    candidates AS (FROM {json_pages(f"({_JSON_FOLDERS} OR folder = 'legacy')")} UNION ALL FROM {_XML_PAGES}),
    counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_versions FROM candidates)
    SELECT id, title, content, file_path, n_versions FROM {top_k("counted", 1, "id", _NEWEST_FIRST)}"""

BUILD_AND_SEARCH = f"""SELECT rank, id, score, count(*) AS n_pages
    FROM {_folder_hits("input", DUMP_QUERY)} JOIN {json_pages("folder = 'input'")} USING (id) GROUP BY ALL"""

SEARCH_ENTRY_POINT = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, rank, id, score FROM {_folder_hits(folder, query)}"
    for run_no, (folder, query) in enumerate(
        [
            ("input2", "winter harbor"),
            ("input3", "winter harbor"),
            ("input3", "stone bridge"),
            ("input3", ""),
        ],
        1,
    )
)

FEDERATED_SEARCH = f"""WITH
    pooled AS ({_scores_by_folder(_JSON_FOLDERS)}),
    own AS ({" UNION ALL ".join(_scores_by_folder(f"folder = '{name}'") for name in ("input", "input2", "input3"))}),
    hits AS (SELECT pooled.*, own.score AS local_score FROM pooled JOIN own USING (folder, id))
    SELECT rank, folder, id, score, local_score FROM {top_k("hits", 30, "NULL", "round(score, 6) DESC, id, folder")}"""

MERGE_INDEX_SEGMENTS = f"""WITH living AS MATERIALIZED {top_k(json_pages(_JSON_FOLDERS), 1, "id", _NEWEST_FIRST)}
    SELECT term, id, tf, count(*) OVER (PARTITION BY term) AS df, arrived_at::DATE AS segment_day
    FROM {postings(analyzed("living", terms()))} JOIN living USING (id)"""

RESUME_INDEX_BUILD = f"""WITH
    files AS (SELECT arrived_at::DATE AS batch_day, count(*) AS n_files, count(*) FILTER (NOT good) AS n_bad_files
        FROM {_JSON_FILES} WHERE folder = 'input' GROUP BY ALL),
    stored AS (SELECT arrived_at::DATE AS batch_day, count(*) AS n_pages, sum(len({tokens()})) AS total_len
        FROM {json_pages("folder = 'input'")} GROUP BY ALL)
    SELECT files.*, coalesce(n_pages, 0) AS n_pages, coalesce(total_len, 0)::BIGINT AS total_len
    FROM files LEFT JOIN stored USING (batch_day)"""
