-- Replays the changes for each capture instead of building intervals. It reads plain URLs only.
WITH located AS (
    SELECT *, lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host,
        rtrim(regexp_extract(url, '//[^/?#]*([^?#]*)', 1), '/') AS path
    FROM captures
), changes AS (
    SELECT list_name, kind, lower(regexp_extract(entry, '^(?:.*//)?([^/?#]*)', 1)) AS domain,
        rtrim(regexp_extract(entry, '^(?:.*//)?[^/?#]*([^?#]*)', 1), '/') AS folder,
        effective_on AS day, bool_and(action = 'add') AS adds
    FROM url_list_changes WHERE domain <> '' GROUP BY ALL
), active AS (
    SELECT page_id, a.list_name, a.kind, a.domain, a.folder, a.day AS valid_from, min(r.day) AS valid_to
    FROM located
    JOIN changes a ON a.adds AND a.day <= fetched_at AND ends_with('.' || host, '.' || a.domain)
        AND starts_with(path || '/', a.folder || '/')
    LEFT JOIN changes r ON NOT r.adds AND r.day > a.day
        AND r.list_name = a.list_name AND r.kind = a.kind AND r.domain = a.domain AND r.folder = a.folder
    GROUP BY ALL
    HAVING coalesce(valid_to > any_value(fetched_at), true)
)
SELECT page_id, url, fetched_at, coalesce(kind = 'block', false) AS blocked, list_name,
    domain || folder AS entry, valid_from, valid_to
FROM located LEFT JOIN active USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(domain) DESC, length(folder) DESC, kind, list_name, valid_from) = 1
