-- Every turn with its intent and domain carried forward, and with a leading gap closed by the first value.
-- uses: distinct_turns
SELECT
    *,
    last_value(nullif(intent_name, '') IGNORE NULLS) OVER so_far AS intent_forward,
    last_value(nullif(knowledge_domain, '') IGNORE NULLS) OVER so_far AS domain_forward,
    coalesce(intent_forward, arg_min(nullif(intent_name, ''), seq) OVER talk) AS intent_filled,
    coalesce(domain_forward, arg_min(nullif(knowledge_domain, ''), seq) OVER talk) AS domain_filled
FROM distinct_turns
WINDOW talk AS (PARTITION BY load_date, sessionid), so_far AS (PARTITION BY load_date, sessionid ORDER BY seq)
