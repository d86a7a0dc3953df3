SELECT cursor_date FROM ${read_load_cursors} WHERE pipeline_name = 'capacity_pipeline'
