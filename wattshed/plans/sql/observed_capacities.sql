-- One row per observation and capacity.
UNPIVOT (FROM ${observations}) ON COLUMNS('capacity') INTO NAME capacity_name VALUE mw
