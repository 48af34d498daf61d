"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

_WORDS_CTE = r"""
    texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    )"""

# Given ``nodes(id)`` and symmetric ``links(a, b)``, computes each node's degree and smallest reachable id.
_CONNECTED_COMPONENTS_CTE = """
    reach(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a
    ),
    grouped AS (
        SELECT id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS root FROM reach GROUP BY id
    )"""

BYTES_REPEATED_FROM_EARLIER_DOCUMENTS = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
    places AS (
        SELECT doc_id, place, data[place : place + 49] AS string
        FROM (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
    ),
    starts AS (
        SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats FROM places
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
    ),
    runs AS (
        SELECT *, removed AND NOT lag(removed, 1, FALSE) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
    )
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

WORDS_IN_REPEATED_WINDOWS = f"""
    WITH {_WORDS_CTE},
    places AS (
        SELECT doc_id, place, words[place] AS word, words[place : place + 34] AS run
        FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts)
    ),
    starts AS (SELECT *, len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM places),
    covered AS (
        SELECT doc_id, place, word,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM starts
    )
    SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
        FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts)
        WHERE place <= greatest(len(words) - 4, 1)
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle) WHERE x.doc_id <> y.doc_id
        GROUP BY a, b, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
    ),
    nodes AS (SELECT doc_id AS id FROM documents),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS doc_id, root AS class_id, n_links, id = root AS kept FROM grouped"""

EMBEDDING_COMPONENTS = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector, len(embedding) AS size FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
    ),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label, size)
        WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.93
    ),
    nodes AS (SELECT vec_id AS id FROM embeddings),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT id AS vec_id, n_links, root AS component_id, id = root AS kept FROM grouped"""

FILTER_INTERACTIONS = f"""
    WITH RECURSIVE {_WORDS_CTE},
    judged AS (
        SELECT coalesce(source, '') AS part,
            doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
            doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
            concat(
                IF(len(words) < 200, 'A', ''),
                IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                IF(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
                IF(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                IF(doc_id > min(doc_id) OVER (PARTITION BY coalesce(text, '')), 'E', '')
            ) AS failed
        FROM documents JOIN texts USING (doc_id)
    ),
    orders(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        WHERE NOT contains(filter_order, letter)
    ),
    played AS (
        SELECT *, list_min([n FOR n IN range(1, 7) IF n = 6 OR contains(failed, filter_order[n])]) AS last_step
        FROM judged, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5
    ),
    counted AS (
        SELECT part, filter_order, step::INT AS step,
            count(*) FILTER (last_step > step) AS kept,
            count(*) FILTER (last_step = step) AS removed,
            count(*) FILTER (last_step < step AND contains(failed, filter_order[step])) AS redundant,
            count(*) FILTER (failed = filter_order[step]) AS unique_fails,
            count(*) FILTER (last_step = step AND is_good) AS good_lost,
            count(*) FILTER (last_step = step AND is_toxic) AS toxic_lost
        FROM played GROUP BY ALL
    )
    SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley, filter_order[step] AS filter
    FROM counted"""

NEAREST_EMBEDDINGS = """
    WITH usable AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
        FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10"""

# Defines ``logged(conv_id, turns)``: each conversation as an ordered list of [role, text] pairs.
LOGGED_CONVERSATIONS_CTE = """
    logged AS (
        SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
        FROM (SELECT conv_id, turn, [coalesce(role, ''), coalesce(text, '')] AS said FROM conversations)
        GROUP BY conv_id
    )"""

# Query suffix that returns the prefix trie nodes. Requires a preceding ``chats(conv_id, turns)`` CTE.
CONVERSATION_TRIE_SQL = """
    nodes AS (
        SELECT turns[:depth] AS path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
            max(len(turns)) = depth AS is_leaf,
            sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth), '')) AS ends_sha256
        FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM chats) GROUP BY path, depth
    ),
    subtrees AS (
        SELECT path[:above] AS top, count(*) FILTER (depth = above + 1) AS n_children,
            count(*) FILTER (is_leaf) AS n_leaves,
            coalesce(sum((n_convs - 1) * length(path[depth][2])), 0)::BIGINT AS saved_tokens
        FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes) GROUP BY top
    )
    SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs,
        n_children, n_leaves, saved_tokens, node.ends_sha256
    FROM nodes node JOIN subtrees ON top = node.path
    LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.path = node.path[:node.depth - 1]"""

CONVERSATION_PREFIXES = (
    f"WITH {LOGGED_CONVERSATIONS_CTE}, chats AS (FROM logged), {CONVERSATION_TRIE_SQL}"
)
