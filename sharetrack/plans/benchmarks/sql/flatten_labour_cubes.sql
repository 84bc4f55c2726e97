WITH documents AS MATERIALIZED (
    SELECT response_id, body::JSON AS doc FROM labour_cubes WHERE json_valid(body)
),
axes AS (
    SELECT response_id, doc, unnest(doc ->> '$.id[*]') AS dim, unnest(range(5)) AS axis
    FROM documents
    WHERE list_sort(doc ->> '$.id[*]') = ['Alder', 'ContentsCode', 'Kjonn', 'Tid', 'Yrke']
      AND json_array_length(doc, '$.size') = 5
),
categories AS (
    SELECT response_id, dim, axis, try_cast(doc -> 'size' ->> axis AS BIGINT) AS size,
           doc -> 'dimension' -> dim -> 'category' -> 'index' AS listing,
           doc -> 'dimension' -> dim -> 'category' -> 'label' AS labels
    FROM axes
),
codes AS (
    SELECT response_id, dim,
           if(json_type(listing) = 'ARRAY', entry.value ->> '$', entry.key) AS code,
           try_cast(if(json_type(listing) = 'ARRAY', entry.key, entry.value ->> '$') AS BIGINT)
               AS place,
           coalesce(try_cast(labels AS MAP(VARCHAR, VARCHAR))[code], code) AS label
    FROM categories, json_each(listing) entry
),
shapes AS (
    SELECT response_id, dim, size, count(DISTINCT code) = size AND count(place) = size AS fits,
           coalesce(product(size) OVER (PARTITION BY response_id ORDER BY axis DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)::BIGINT AS stride
    FROM categories LEFT JOIN codes USING (response_id, dim)
    GROUP BY response_id, dim, axis, size
),
numbered AS (
    SELECT response_id, unnest(range(n_cells)) AS cell_no
    FROM (
        SELECT response_id, product(size)::BIGINT AS n_cells
        FROM shapes
        GROUP BY response_id
        HAVING count(*) FILTER (fits) = 5
    ) JOIN documents USING (response_id)
    WHERE json_type(doc, '$.value') = 'OBJECT' OR json_array_length(doc, '$.value') = n_cells
),
numbers AS (
    SELECT response_id, entry.key AS cell_key, try_cast(entry.value AS DOUBLE) AS cell_value
    FROM (SELECT response_id, doc -> 'value' AS listed FROM documents), json_each(listed) entry
    WHERE entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
cells AS (
    SELECT response_id, cell_no,
           max(code) FILTER (dim = 'Yrke') AS occupation_code,
           max(code) FILTER (dim = 'ContentsCode') AS measure_code,
           max(code) FILTER (dim = 'Tid') AS quarter_code,
           max(code) FILTER (dim = 'Alder') AS age_code,
           max(code) FILTER (dim = 'Kjonn') AS sex_code,
           max(label) FILTER (dim = 'Yrke') AS occupation_label,
           max(label) FILTER (dim = 'Alder') AS age_label,
           max(label) FILTER (dim = 'Kjonn') AS sex_label
    FROM (
        SELECT response_id, cell_no, dim, cell_no // stride % size AS place
        FROM numbered JOIN shapes USING (response_id)
    ) JOIN codes USING (response_id, dim, place)
    GROUP BY ALL
)
SELECT cells.*, cell_value
FROM cells
LEFT JOIN numbers ON numbers.response_id = cells.response_id AND cell_key = cell_no::VARCHAR
