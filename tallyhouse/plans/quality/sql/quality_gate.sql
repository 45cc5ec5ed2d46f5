WITH rules AS (
    SELECT *, regexp_full_match(rule_id, 'C0[1-4]|U0[1245]|I..|V0[1236]') AS blocks
    FROM (
        SELECT * FROM completeness_and_uniqueness
        UNION ALL SELECT * FROM integrity_and_validity
        UNION ALL SELECT * FROM consistency_and_reconciliation
    )
)
SELECT rule_id,
       ['complétude', 'unicité', 'intégrité', 'validité', 'cohérence', 'réconciliation'][instr('CUIVKB', rule_id[1])]
           AS dimension,
       if(blocks, 'blocking', 'warning') AS severity, checked, failed,
       if(checked = 0, 1, greatest(0, 1 - failed / checked)) AS pass_rate,
       CASE WHEN failed = 0 THEN 'PASS' WHEN blocks THEN 'FAIL' ELSE 'WARN' END AS status,
       (bool_and(failed = 0 OR NOT blocks) OVER ())::INTEGER AS publishable
FROM rules
