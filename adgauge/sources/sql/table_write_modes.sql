SELECT call_no, mode, outcome,
       copies * (SELECT count(*) FROM ad_stats) AS row_count,
       (copies * (SELECT coalesce(sum(expences), 0) FROM ad_stats))::DECIMAL(28, 4) AS total_expences
FROM (
    VALUES (1, 'fail', 'written', 1), (2, 'append', 'written', 2),
           (3, 'fail', 'refused', 2), (4, 'replace', 'written', 1)
) AS calls (call_no, mode, outcome, copies)
