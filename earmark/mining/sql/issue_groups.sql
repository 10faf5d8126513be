-- Compares every pair of issues that share a word, then spreads the first wording along the links.
WITH RECURSIVE issues AS (
    SELECT issue, count(*) AS reports, list_distinct(string_split(issue, ' ')) AS words
    FROM {{rows_with_issue}}
    GROUP BY issue
), postings AS (
    SELECT issue, len(words) AS size, unnest(words) AS word FROM issues
), links AS (
    SELECT a.issue, b.issue AS other
    FROM postings AS a JOIN postings AS b USING (word)
    GROUP BY a.issue, b.issue, a.size, b.size
    HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
), reached AS (
    SELECT issue, issue AS origin FROM links GROUP BY issue HAVING issue = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (issue) WHERE origin < other
)
SELECT issue, group_issue, count(*) OVER same AS group_size,
       (sum(reports) OVER same)::BIGINT AS group_reports
FROM issues JOIN (SELECT issue, min(origin) AS group_issue FROM reached GROUP BY issue) USING (issue)
WINDOW same AS (PARTITION BY group_issue)
