"""Reference DuckDB queries that define the expected output of jobs with exact results. Not designed to scale."""

EXACT_DUPLICATES_SQL = r"""
with texts as (
    select doc_id, length(coalesce(text, '')) as size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id,
    first(doc_id) over (partition by content order by size desc, doc_id nulls last) as keep_id,
    count(*) over (partition by content) as group_size,
    doc_id is not distinct from keep_id as kept,
    sha256(content) as text_sha256
from texts
"""

# Assumes document ids are non-null and unique.
NEAR_DUPLICATES_SQL = r"""
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), words as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word, 1) over along, lead(word, 2) over along) as shingle
    from words
    window along as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 2, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id, b.doc_id as other_id, count(*) as n_shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by all
), links as (
    select shared.doc_id, other_id
    from shared join sizes a on a.doc_id = shared.doc_id join sizes b on b.doc_id = other_id
    where 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
), reached as (
    select doc_id, doc_id as other_id from sizes
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, n_shingles,
    (select min(other_id) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where links.doc_id = sizes.doc_id) as n_links
from sizes
"""
