SELECT execution_id, node_pos, place, node_class,
    coalesce(len(schema_fields), 0)::INT AS field_count
FROM command_log AS node, unnest(['root', 'leaf']) AS places(place)
WHERE node_class NOT IN (SELECT node_class FROM {{node_classes}})
    AND NOT regexp_matches(node_class, '^InsertInto|RDD\d*$|^CompactTable$')
    AND if(place = 'root', node_pos = 0, NOT EXISTS (
        SELECT 1 FROM command_log AS child
        WHERE child.execution_id = node.execution_id AND child.parent_pos = node.node_pos))
