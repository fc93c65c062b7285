-- The elements that hold the arms' messages, and a pattern for the HTML that goes before them.
-- uses: screening_keywords
SELECT coalesce(string_agg(format('<{0} id="treat{1}">{2}</{0}>', if(treatment_group = 4, 'div', 'p'),
                                  treatment_group, message), '' ORDER BY treatment_group), '') AS block,
       (SELECT '(?is)^.*?(' || string_agg(keyword, '|') || ').*?</ul>' FROM screening_keywords) AS through_list
FROM treatments
