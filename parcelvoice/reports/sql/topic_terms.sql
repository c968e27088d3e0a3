-- The topics of each sentiment with their keywords. The empty term is in every text.
SELECT precedence, sentiment, label, unnest(terms) AS term
FROM (VALUES
    (1, 'Negative', 'Warehouse (Missing Items / Quantity Shortage)',
     ['não recebi', 'nao recebi', 'não veio', 'nao veio', 'faltando', 'faltou', 'incompleto', 'quantidade',
      'apenas um', 'somente um', 'menos do que', 'menos que', 'produto a menos']),
    (2, 'Negative', 'Logistics (Delay)', ['atraso', 'demorou', 'prazo', 'entreg']),
    (3, 'Negative', 'Product Quality (Defect)',
     ['quebrado', 'estragado', 'defeito', 'danificado', 'pessima qualidade']),
    (4, 'Negative', 'Warehouse (Wrong Delivery)', ['errado', 'trocado', 'falta', 'incompleto']),
    (5, 'Negative', 'Other Complaints (Rating-based)', ['']),
    (6, 'Positive', 'Praise: Fast Delivery', ['rápido', 'antes do prazo', 'velocidade', 'vapt']),
    (7, 'Positive', 'Praise: Product Quality', ['excelente', 'otimo', 'perfeito', 'lindo', 'maravilhoso', 'qualidade']),
    (8, 'Positive', 'General Appreciation', ['']),
    (9, 'Neutral', 'Neutral / No Comment', [''])
) AS topics(precedence, sentiment, label, terms)
