"""DuckDB reference implementations of the reports in ``queries`` that SQL can express."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT_SQL = _LOWER_SQL_TEMPLATE.format("coalesce(text, '')")
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
with texts as (select doc_id, {_TERMS_SQL} as words from documents),
items as (select item_id, {_TERMS_SQL} as words, least(len(words), 10) as size from benchmark),
phrases as (
    select item_id, size, array_to_string(words[start : start + size - 1], ' ') as phrase
    from (select *, unnest(range(1, len(words) - size + 2)) as start from items where size > 0)
),
places as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as start from texts),
runs as (
    select doc_id, start, string_agg(word, ' ') over ahead as run from places
    window ahead as (partition by doc_id order by start rows between current row and 9 following)
),
matches as (
    from runs join phrases on size = 10 and run = phrase
    union all
    from runs join phrases on size < 10 and starts_with(run || ' ', phrase || ' ')
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(start, start + size)) as place
    from matches
),
found as (
    select doc_id, count(distinct place) as hit, list_sort(list(distinct item)) as item_ids
    from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hit, 0) as n_hit,
    coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256,
    hit is not null as contaminated
from texts left join found using (doc_id)
"""

REPEATED_PASSAGES = f"""
with texts as (select doc_id, {_WORDS_SQL} as words from documents),
places as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
runs as (
    select *, if(count(*) over ahead = 13, string_agg(word, ' ') over ahead, null) as run
    from places
    window ahead as (partition by doc_id order by place rows between current row and 12 following)
),
starts as (
    select *, run is not null and doc_id > min(doc_id) over (partition by run) as repeats from runs
),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 12 preceding) as gone
    from starts
)
select doc_id, count(word) as n_words, count(word) filter (gone) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not gone), '')) as kept_sha256
from (select doc_id from documents) left join covered using (doc_id)
group by doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
with recursive lowered as (select doc_id, {_LOWER_TEXT_SQL} as text from documents),
texts as (select doc_id, {_WORDS_SQL} as words from lowered),
places as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle from places
    window ahead as (partition by doc_id order by place rows between current row and 3 following)
    qualify place = 1 or count(*) over ahead = 4
),
sizes as (
    select doc_id, count(shingle) as size
    from (select doc_id from documents) left join shingles using (doc_id) group by doc_id
),
shared as (
    select x.doc_id as a, y.doc_id as b, count(*) as common
    from shingles x join shingles y using (shingle) group by all
),
links as materialized (
    select a, b from shared, sizes x, sizes y
    where x.doc_id = a and y.doc_id = b and 100 * common >= 80 * (x.size + y.size - common)
),
reached as (
    select doc_id, doc_id as origin from documents
    union select b, origin from reached join links on a = doc_id
)
select doc_id, size as n_shingles, min(origin) as component_id, doc_id = min(origin) as kept
from reached join sizes using (doc_id) group by doc_id, size
"""

URL_VERDICTS = f"""
with rules(verdict, suffix, prefix) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
split as (
    select page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) as parts
    from pages
),
located as (select page_id, {_LOWER_SQL_TEMPLATE.format("parts.h")} as host, parts.p as path from split)
select page_id, host, path, suffix || prefix as rule, coalesce(verdict, 'allow') as verdict
from located left join rules on ends_with('.' || host, '.' || suffix) and starts_with(path, prefix)
qualify row_number() over (partition by page_id order by length(suffix || prefix) desc) = 1
"""
