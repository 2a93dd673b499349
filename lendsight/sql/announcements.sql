-- Each message about a new loan, once.
SELECT DISTINCT * FROM {source} WHERE change_type = 'new'
