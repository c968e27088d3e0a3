-- The Portuguese keywords of each sentiment.
SELECT 'Negative' AS polarity, unnest([
    'atraso', 'demorou', 'não recebi', 'nao recebi', 'não veio', 'nao veio', 'faltando', 'faltou', 'incompleto',
    'quantidade', 'ruim', 'pessimo', 'quebrado', 'estragado', 'defeito', 'falta', 'errado']) AS term
UNION ALL
SELECT 'Positive', unnest([
    'excelente', 'otimo', 'perfeito', 'lindo', 'adorou', 'parabens', 'recomendo', 'rápido', 'bom', '100%'])
