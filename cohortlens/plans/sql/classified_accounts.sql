FROM ({{account_policies}}) WHERE politica IS NOT NULL
