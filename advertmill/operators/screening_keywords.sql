-- The wording that introduces qualifications.
SELECT unnest(['qualifications', 'years of', 'what you have', 'what you''ll need', 'what you''ll bring',
               'experience and attributes']) AS keyword
