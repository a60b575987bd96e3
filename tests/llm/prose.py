"""Synthetic multilingual test data: a short story about a village morning in many scripts."""

PROSE_BY_LANGUAGE = {
    "English": """Early in the morning the children walked along the river to the old school. The
        baker had already opened the shop, and the smell of fresh bread filled the whole street.""",
    "Vietnamese": """Sáng sớm, bọn trẻ đi dọc theo con sông đến ngôi trường cũ. Người thợ làm bánh
        đã mở cửa hàng, và mùi bánh mì mới nướng lan khắp con phố.""",
    "Russian": """Рано утром дети шли вдоль реки к старой школе. Пекарь уже открыл свою лавку, и
        запах свежего хлеба наполнял всю улицу. После обеда начался дождь.""",
    "Greek": """Νωρίς το πρωί τα παιδιά περπατούσαν δίπλα στο ποτάμι προς το παλιό σχολείο. Ο
        φούρναρης είχε ήδη ανοίξει το μαγαζί του και η μυρωδιά του ψωμιού γέμιζε τον δρόμο.""",
    "Arabic": """في الصباح الباكر مشى الأطفال على طول النهر إلى المدرسة القديمة. كان الخباز قد فتح
        دكانه وملأت رائحة الخبز الطازج الشارع كله. وبعد الظهر بدأ المطر.""",
    "Hebrew": """מוקדם בבוקר הלכו הילדים לאורך הנהר אל בית הספר הישן. האופה כבר פתח את החנות שלו
        וריח הלחם הטרי מילא את כל הרחוב. אחרי הצהריים התחיל לרדת גשם.""",
    "Hindi": """सुबह जल्दी बच्चे नदी के किनारे पुराने स्कूल की ओर चल रहे थे। दुकान पहले ही खुल चुकी
        थी और ताज़ी रोटी की खुशबू पूरी गली में फैल रही थी।""",
    "Bengali": """খুব সকালে শিশুরা নদীর ধার দিয়ে পুরনো স্কুলের দিকে হাঁটছিল। দোকান আগেই খুলে
        গিয়েছিল এবং তাজা রুটির গন্ধে পুরো রাস্তা ভরে ছিল। দুপুরের পরে বৃষ্টি শুরু হল।""",
    "Tamil": """அதிகாலையில் குழந்தைகள் ஆற்றின் கரையில் பழைய பள்ளிக்கு நடந்து சென்றார்கள். கடை
        ஏற்கனவே திறந்து இருந்தது. புதிய ரொட்டியின் மணம் தெரு முழுவதும் பரவியது. மதியம் மழை பெய்யத்
        தொடங்கியது. எல்லோரும் வீட்டுக்கு வந்தார்கள்.""",
    "Thai": """ตอนเช้า เด็ก เดิน ไป ตาม แม่น้ำ เพื่อ ไป โรงเรียน เก่า ร้าน ขนมปัง เปิด แล้ว และ
        กลิ่น หอม ลอย ไป ทั่ว ถนน ตอนบ่าย ฝน เริ่ม ตก""",
    "Korean": """이른 아침에 아이들은 강을 따라 오래된 학교로 걸어갔다. 빵집은 벌써 문을 열었고
        갓 구운 빵 냄새가 온 거리를 가득 채웠다. 오후에는 비가 내리기 시작했다.""",
    "Japanese": """朝早く、 子どもたちは 川に 沿って 古い 学校へ 歩いて いきました。 パン屋は もう
        店を 開けて いて、 焼きたての パンの においが 通りに 広がって いました。 午後は 雨でした。""",
    "Chinese": """一大早， 孩子们 沿着 河边 走向 那所 老 学校。 面包师 已经 打开了 店门， 新鲜
        面包的 香味 飘满了 整条 街道。 下午 开始 下雨， 大家 都 回家了。""",
}
