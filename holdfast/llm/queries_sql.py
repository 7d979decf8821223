"""Naive DuckDB reference implementations of the corpus queries, used to verify their results in tests."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NEAR_DUPLICATE_GROUPS = f"""
with recursive
worded as (
    select doc_id, regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}'), {_WORD}) as words
    from documents),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from worded where len(words) > 0),
sizes as (select doc_id, count(shingle) as size from documents left join shingles using (doc_id) group by doc_id),
common as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id group by all),
links as (
    select one, other from common join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 75 * (a.size + b.size - shared)),
reached(doc_id, target) as (
    select doc_id, doc_id from documents union select doc_id, other from reached join links on one = target)
select doc_id, size as n_shingles,
    (select min(target) from reached where reached.doc_id = sizes.doc_id) as component_id,
    (select count(*) from links where one = doc_id) as n_links
from sizes"""

REPEATED_PASSAGES = f"""
with worded as (select doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) as words from documents),
placed as (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from worded),
windows as (
    select *, case when count(*) over ahead = 35 then md5(string_agg(word, ' ') over ahead) end as passage
    from placed window ahead as (partition by doc_id order by place rows between current row and 34 following)),
judged as (select *, count(passage) over (partition by passage) > 1 as repeats from windows),
marked as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 34 preceding) as removed from judged)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join marked using (doc_id) group by doc_id"""
