-- id: M05
-- domain: marketing
-- title: Souscriptions par formation
-- question: How many calls and subscriptions does each level of education bring?
-- grain: education
SELECT education AS label, count(*) AS n_rows, double(sum(subscribed)) AS total
FROM fact_marketing_contact
WHERE education IS NOT NULL
GROUP BY education
ORDER BY label
