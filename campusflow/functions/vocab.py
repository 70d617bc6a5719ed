"""Small word lists for generated personal data, addresses and labels.

Generated people, places and descriptions are picked from these lists by
seeded draws; the lists only need to be varied, not complete.
"""

# Russian surnames in the masculine form.
LAST_NAMES = (
    "Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Михайлов",
    "Новиков", "Фёдоров", "Морозов", "Волков", "Алексеев", "Лебедев", "Семёнов", "Егоров",
    "Павлов", "Козлов", "Степанов", "Николаев", "Орлов", "Андреев", "Макаров", "Никитин",
    "Захаров", "Зайцев", "Соловьёв", "Борисов", "Яковлев", "Григорьев",
)

# Russian given names.
FIRST_NAMES = (
    "Александр", "Дмитрий", "Максим", "Сергей", "Андрей", "Алексей", "Артём", "Илья",
    "Кирилл", "Михаил", "Никита", "Матвей", "Роман", "Егор", "Арсений", "Анна", "Мария",
    "Елена", "Дарья", "Алина", "Ирина", "Екатерина", "Ольга", "Наталья", "Татьяна",
    "Юлия", "Полина", "Виктория", "Ксения", "Светлана",
)

# Russian patronymics.
PATRONYMICS = (
    "Александрович", "Дмитриевич", "Сергеевич", "Андреевич", "Алексеевич", "Михайлович",
    "Иванович", "Петрович", "Николаевич", "Владимирович", "Александровна", "Дмитриевна",
    "Сергеевна", "Андреевна", "Алексеевна", "Михайловна", "Ивановна", "Петровна",
    "Николаевна", "Владимировна",
)

# Russian cities.
CITIES = (
    "Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург", "Казань", "Нижний Новгород",
    "Челябинск", "Самара", "Омск", "Ростов-на-Дону", "Уфа", "Красноярск", "Воронеж", "Пермь",
    "Волгоград", "Краснодар", "Саратов", "Тюмень", "Тольятти", "Ижевск", "Барнаул",
    "Ульяновск", "Иркутск", "Хабаровск", "Ярославль", "Владивосток", "Махачкала", "Томск",
    "Оренбург", "Кемерово",
)

# Street names.
STREETS = (
    "Ленина", "Мира", "Советская", "Садовая", "Школьная", "Лесная", "Молодёжная",
    "Центральная", "Новая", "Набережная", "Гагарина", "Пушкина", "Заречная", "Полевая",
    "Строителей", "Октябрьская", "Победы", "Комсомольская", "Солнечная", "Луговая",
)

# Latin words for e-mail local parts and their domains.
EMAIL_WORDS = (
    "alex", "maria", "ivan", "olga", "sergey", "anna", "dmitry", "elena", "pavel", "irina",
    "nikita", "daria", "roman", "polina", "artem", "yulia",
)
EMAIL_DOMAINS = ("example.org", "example.com", "example.net", "mail.example", "post.example")

GENDERS = ("М", "Ж")
