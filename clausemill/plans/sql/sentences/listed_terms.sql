-- A starred term also counts with a final s. In the regular expression, each word stands in angle brackets.
WITH starred AS (
    SELECT kind, grouped_as, unnest(string_split(terms, ', ')) AS notation
    FROM (VALUES
        ('party', 'upstream', 'supplier*, vendor*, manufacturer*, licensor*, subcontractor*, service provider*'),
        ('party', 'downstream', 'customer*, client*, distributor*, reseller*, licensee*, franchisee*'),
        ('operational', 'relationship', 'relationship*, relation*, doing business, goodwill, franchise'),
        ('operational', 'action', 'supply, supplying, supplied, purchase, purchasing, procure, procurement, '
            || 'order*, fulfill, fulfillment, ship, shipping, shipment*, deliver, delivery, deliverables, transport, '
            || 'transportation, provide services'),
        ('operational', 'asset', 'agreement*, contract*, inventory, stock, material*, goods, product*, '
            || 'service*, part*, component*, equipment, software')
    ) AS lists(kind, grouped_as, terms)
)
SELECT kind, grouped_as, rtrim(notation, '*') AS term,
       '<' || replace(replace(replace(notation, '*', 's?'), ' ', '>{space}+<'), 'subcon', 'sub(>-<)?con') || '>' AS regex
FROM starred
