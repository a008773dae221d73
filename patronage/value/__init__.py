"""Customer lifetime value (CLV) prediction over a twelve-month horizon."""
