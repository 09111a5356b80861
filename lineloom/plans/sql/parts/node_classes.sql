SELECT unnest(string_split_regex(classes, '\s+')) AS node_class, role, lifecycle
FROM (VALUES
    ('input', NULL, 'LogicalRelation LogicalRDD HadoopRDD NewHadoopRDD DataSourceV2Relation
        DataSourceV2ScanRelation'),
    ('output', 'CREATE', 'CreateTableCommand CreateTableLikeCommand CreateDataSourceTableCommand
        CreateDataSourceTableAsSelectCommand CreateHiveTableAsSelectCommand CreateTableAsSelect
        CreateV2Table'),
    ('output', 'OVERWRITE', 'ReplaceTable ReplaceTableAsSelect OverwriteByExpression
        OverwritePartitionsDynamic'),
    ('output', 'by mode', 'SaveIntoDataSourceCommand OptimizedCreateHiveTableAsSelectCommand
        InsertInto'),
    ('output', 'RENAME', 'AlterTableRenameCommand RenameTable'),
    ('output', 'DROP', 'DropTableCommand DropTable'),
    ('output', 'TRUNCATE', 'TruncateTableCommand'),
    ('output', NULL, 'AppendData LoadDataCommand DeleteFromTable ReplaceData UpdateTable
        MergeIntoTable AlterTable AlterTableAddColumnsCommand LogicalRelation DataSourceV2Relation')
) AS rules(role, lifecycle, classes)
