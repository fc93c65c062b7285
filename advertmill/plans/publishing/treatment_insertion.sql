-- The formatted adverts that lacked the arms' messages, with the messages put in.
-- uses: current_job_html, treatment_block
WITH cut AS (
    SELECT id, job_html AS html, block, regexp_extract(job_html, through_list) AS head
    FROM current_job_html, treatment_block
    WHERE job_html <> '' AND NOT contains(job_html, 'id="treat')
)
SELECT id AS listing_id, if(head = '', html || block, head || block || html[length(head) + 1:]) AS job_html,
       head <> '' AS treatment_anchored
FROM cut
