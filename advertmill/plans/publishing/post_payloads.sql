-- The create-draft request of each linked listing that the model has formatted.
-- uses: current_job_html, job_posting_jsonld
WITH drafts AS (
    SELECT id, concat_ws(' - ', l.title, l.location) AS title, 'draft' AS status, job_url_direct AS footnotes,
           job_html, concat_ws(chr(10), '<!-- wp:html -->', google_ad_scripts, '<!-- /wp:html -->',
                               'Read the advert, then press Continue.', job_html) AS content
    FROM current_listings l JOIN current_job_html USING (id) JOIN job_posting_jsonld USING (id)
    WHERE job_url_direct IS NOT NULL AND job_html <> ''
)
SELECT * EXCLUDE (content),
       json_object('title', title, 'content', content, 'status', status,
                   'meta', json_object('footnotes', footnotes))::VARCHAR AS payload
FROM drafts
