-- The lines of the name lists without their outer white space.
SELECT list_name, trim(line_text, ' ' || chr(9) || chr(13) || chr(10)) AS listed_name
FROM name_list_lines
