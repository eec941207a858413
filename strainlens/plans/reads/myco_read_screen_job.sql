SELECT * FROM ${screen_reports} WHERE db = 'myco'
