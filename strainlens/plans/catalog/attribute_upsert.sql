SELECT doc_key, attribute.name, attribute.value, update_id
FROM (SELECT *, unnest(attrs) AS attribute, generate_subscripts(attrs, 1) AS element FROM attr_updates)
WHERE attribute.name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_key, attribute.name ORDER BY updated_at DESC, update_id DESC, element DESC) = 1
