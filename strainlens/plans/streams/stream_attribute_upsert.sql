SELECT doc_key, coalesce(settings, []) AS attrs, count(DISTINCT update_id) AS updates,
       max(updated_at) AS last_updated_at
FROM attr_updates
LEFT JOIN (
    SELECT doc_key, list({'name': name, 'value': value} ORDER BY name) AS settings FROM ${attribute_upsert} GROUP BY ALL
) USING (doc_key)
GROUP BY ALL
